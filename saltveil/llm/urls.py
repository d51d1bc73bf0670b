"""URL filtering by explicit rules, falling back to host reputation in the link graph.

Trust propagates from trusted hosts along outgoing links (Gyongyi et al., "Combating Web Spam with TrustRank", 2004).
Distrust propagates backward from blocked hosts to the hosts that link to them (Krishnan and Raj, "Web Spam
Detection with Anti-Trust Rank", 2006). Both are personalized PageRank and are computed in the same joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.llm.columns import ascii_lower, pack_row, text_or_empty, unpack_row
from saltveil.plans.frames import union_all
from saltveil.plans.joins import join_lookup
from saltveil.plans.scratch import Scratch

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
LINKED_HOST = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
# A host becomes a blocked seed if any dot- or hyphen-delimited token in its name is one of these words.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
TOLERANCE = 1e-6
# Compact the score deltas into one table after this many iterations to keep storage and the final query plan small.
STEPS_PER_SUM = 16


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for pages on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = TOLERANCE,
    steps: int | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``.

    The longest matching rule applies, with block rules taking precedence on ties. If no rule matches, a
    page is blocked when its host's distrust exceeds its trust by at least ``threshold``. A host's trust
    and distrust are seeded with the fractions of its pages that the rules allow and block, respectively.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is
    allowed. Null HTML has no links. Links are deduplicated, and links within a host are ignored.

    Args:
        seeds: Additional seed scores from blocklists or allowlists of any size, with columns ``host``,
            ``trust`` and ``distrust``. A score of 1 means certainty. The maximum score per host is used.
    """
    scratch = Scratch(pages.sparkSession)
    parsed = pages.select(
        pack_row(pages),
        text_or_empty(url).alias("url"),
        *_host_and_path(text_or_empty(url)),
    )
    pages_with_rule = parsed.withColumn(
        "rule", _longest_matching_rule(rules, F.col("host"), F.col("path"))
    )

    all_seeds = _seeds_from_rules(pages_with_rule, blocked_words)
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select("host", "trust", "distrust"))
    links = host_links(pages, url=url, html=html)
    scores = scratch.hold(
        host_reputation(
            links, all_seeds, damping=damping, tolerance=tolerance, steps=steps
        )
    )

    trust, distrust = (F.coalesce(score, F.lit(0.0)) for score in ("trust", "distrust"))
    verdict = F.coalesce(
        "rule.verdict", F.when(distrust - trust >= threshold, BLOCK).otherwise(ALLOW)
    )
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule.name"),
        "verdict": verdict,
    }
    scored = join_lookup(pages_with_rule, scores, "host", "left", spread_by=["url"])
    return unpack_row(scored, {**new_columns, "trust": trust, "distrust": distrust})


def host_links(pages: DataFrame, *, url: str = "url", html: str = "html") -> DataFrame:
    """Extract the distinct (``source``, ``target``) host edges from page links, excluding self-loops."""
    targets = F.array_distinct(
        F.regexp_extract_all(text_or_empty(html), F.lit(LINKED_HOST))
    )
    exploded = pages.select(
        _host_and_path(text_or_empty(url))[0], F.explode(targets).alias("target")
    )
    links = exploded.select(
        F.col("host").alias("source"), ascii_lower(F.col("target")).alias("target")
    )
    return links.filter("source <> '' AND source <> target").distinct()


def host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = TOLERANCE,
    steps: int | None = None,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from the seeds.

    A host's score is its seed plus ``damping`` times the sum of its neighbors' scores, each divided by that
    neighbor's degree. Scores are not normalized, so a threshold means the same in a graph of any size.
    Each iteration propagates only the previous iteration's score deltas and is materialized.

    Args:
        tolerance: Stop once the remaining iterations could add at most this much, summed over all hosts.
        steps: Maximum number of iterations, regardless of convergence. Unlimited by default.
    """
    if steps is None and not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "scores converge only with a damping from 0 to below 1 and a positive tolerance"
        )
    scratch = Scratch(links.sparkSession)
    forward = F.struct(
        F.lit("trust").alias("kind"),
        F.col("source").alias("host"),
        F.col("target").alias("next"),
    )
    reverse = F.struct(
        F.lit("distrust").alias("kind"),
        F.col("target").alias("host"),
        F.col("source").alias("next"),
    )
    edges = scratch.hold(links.select(F.inline(F.array(forward, reverse))))
    degrees = scratch.hold(edges.groupBy("kind", "host").count())

    seed_scores = seeds.unpivot("host", ["trust", "distrust"], "kind", "score").filter(
        "score > 0"
    )
    deltas = [
        scratch.hold(
            seed_scores.groupBy("kind", "host").agg(
                F.max("score").cast("double").alias("score")
            )
        )
    ]
    for _ in count() if steps is None else range(steps):
        frontier = deltas[-1].join(degrees, ["kind", "host"])
        messages = join_lookup(edges, frontier, ["kind", "host"], spread_by=["next"])
        contribution = F.col("score") * damping / F.col("count")
        aggregated = messages.groupBy("kind", F.col("next").alias("host")).agg(
            F.sum(contribution).alias("score")
        )
        delta, metrics = scratch.measure(aggregated, moving=F.sum("score"))
        deltas.append(delta)
        if (metrics["moving"] or 0) * damping <= tolerance * (1 - damping):
            break
        if len(deltas) > STEPS_PER_SUM:
            compacted = (
                union_all(deltas[:-1])
                .groupBy("kind", "host")
                .agg(F.sum("score").alias("score"))
            )
            deltas = [scratch.hold(compacted), delta]
            scratch.keep_only(edges, degrees, *deltas)
    return (
        union_all(deltas)
        .groupBy("host")
        .pivot("kind", ["trust", "distrust"])
        .sum("score")
        .fillna(0.0)
    )


def _host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (F.regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    return ascii_lower(host).alias("host"), path.alias("path")


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    matches = [
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _seeds_from_rules(
    pages_with_rule: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    allowed_ratio, blocked_ratio = (
        F.count_if(F.col("rule.verdict") == verdict) / F.count("*")
        for verdict in (ALLOW, BLOCK)
    )
    has_blocked_word = F.exists(
        F.split("host", "[.-]"), lambda word: word.isin(*blocked_words)
    ).cast("double")
    by_host = pages_with_rule.filter("host <> ''").groupBy("host")
    return by_host.agg(
        allowed_ratio.alias("trust"),
        F.greatest(blocked_ratio, has_blocked_word).alias("distrust"),
    )
