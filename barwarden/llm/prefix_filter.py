"""Prefix filtering for set similarity joins, based on each set's rarest shingles (Xiao, Wang, Lin and Yu, 2008).

Shingles are ordered by ascending frequency. Two similar sets must each have enough shingles from their first shared
one onwards to reach the required overlap. Boilerplate shingles sort last, so documents that share little else are
pruned. The bounds are exact and are applied without generating pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.operators.joins import proportional_salted_join
from barwarden.storage.workspace import materialise

# Bucket set sizes within about 3% of each other, so each shingle has at most a few hundred size buckets.
_SIZE_CLASS = "floor(32 * ln(size)) AS size_class"


def find_candidate_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``shingle``, ``node`` and ``component`` for each shingle that may be the first shared with a similar set.

    ``sets`` has ``node``, ``component`` and ``shingles``, and is read twice. Any two sets in different components with
    a Jaccard index of at least ``percent`` share an output shingle, and the smaller set's row is flagged ``leads``.
    """
    prefixes = materialise(_prefixes(sets, percent), "prefixes")
    bucket_stats = prefixes.groupBy("shingle", "leads", F.expr(_SIZE_CLASS)).agg(
        F.expr("struct(min(size) AS size, max(reach) AS reach) AS holder"),
        F.expr("min(component) AS lowest"),
        F.expr("max(component) AS highest"),
        F.expr("count(*) AS count"),
    )
    size_bounds = (
        bucket_stats.groupBy("shingle")
        .agg(
            F.expr("collect_list(IF(leads, holder, NULL)) AS leaders"),
            F.expr("min(lowest) < max(highest) AS open"),
            F.expr("sum(count) AS count"),
        )
        .where("open AND size(leaders) > 0")
    )
    return (
        proportional_salted_join(prefixes, size_bounds, "shingle", spread_by="node")
        .where(
            "exists(leaders, leader -> leader.size <= reach AND size <= leader.reach)"
        )
        .select("shingle", "node", "component", "leads")
    )


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's rarest shared shingles. ``reach`` is the maximum size of a similar set sharing no rarer one."""
    postings = sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = postings.groupBy("shingle").count().where("count > 1")
    n_remaining = (
        "bigint(row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle))"
    )
    return (
        proportional_salted_join(postings, shared_shingles, "shingle", spread_by="node")
        .selectExpr(
            "shingle",
            "node",
            "component",
            "size",
            f"{100 + percent} * {n_remaining} DIV {percent} - size AS reach",
        )
        .where(f"100 * reach >= {percent}L * size")
        .selectExpr("*", "reach >= size AS leads")
    )
