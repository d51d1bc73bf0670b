"""Pseudonymize tables on Spark, audit the result, and analyse orders without personal data."""

from saltveil.jobs.deployment import Deployment
from saltveil.model.policy import Policy
from saltveil.model.shop import Shop
from saltveil.model.tables import TableSpec
from saltveil.operators.masking import curate
from saltveil.session import build_session
from saltveil.sources.zone import Zone

__all__ = [
    "Deployment",
    "Policy",
    "Shop",
    "TableSpec",
    "Zone",
    "build_session",
    "curate",
]
