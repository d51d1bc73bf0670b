"""Distribute the package to Python workers on clusters where it is not installed."""

import io
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from saltveil.plans.scratch import Scratch
from saltveil.sources.filesystem import Location

PACKAGE = Path(__file__).parents[1]


def ship_package() -> None:
    """Ship the package source to the executors through shared storage, once per application.

    This is a no-op if the package was imported from an archive, as with ``--py-files``.
    """
    if PACKAGE.is_dir():
        _ship_once(SparkSession.active().sparkContext.applicationId)


@cache
def _ship_once(application_id: str) -> None:
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(PACKAGE.parent))
    path = Scratch(spark).path(
        f"{PACKAGE.name}-{application_id}-{uuid.uuid4().hex}.zip"
    )
    Location(spark, path).create(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
