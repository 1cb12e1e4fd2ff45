"""Detect symbols that duplicate the same instrument's bars, such as renamed or misspelt tickers.

Two tickers are linked if enough of their bars match on date, prices and volume. A self-join on every bar would be
quadratic when a history has many duplicates, so shared bars are handled in two ways:

* A *rare* bar is shared by few tickers, which are paired directly.
* A *common* bar is never expanded into pairs. Tickers with identical common bars are deduplicated into one weighted
  member, and members that contain most of the same history are linked without comparison. The rest are compared
  block by block, using a matrix product that yields only link counts and a spanning forest.

Each link is counted on exactly one of the two paths, so the result is exact.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.operators.components import connected_components, merge_roots
from barwarden.operators.joins import salted_join
from barwarden.operators.selection import union_by_name
from barwarden.schemas import PRICES
from barwarden.session import register_pickle_by_value
from barwarden.storage.workspace import materialise

_BAR_COLUMNS = ["date", *PRICES, "volume"]
_BARS_PER_MATMUL = 4096


def find_mirrored_groups(
    bars: DataFrame,
    min_shared: int = 5,
    max_rare_holders: int = 8,
    block_size: int = 1024,
) -> DataFrame:
    """Return each linked ticker with its direct link count and the minimum ticker and size of its connected component."""
    shared_bars = materialise(_find_shared_bars(bars), "shared-bars")
    rare_bars = shared_bars.where(f"holders <= {max_rare_holders:d}")
    common_bars = shared_bars.where(f"holders > {max_rare_holders:d}")
    pairs = _count_rare_pair_overlaps(rare_bars)
    if common_bars.isEmpty():
        links = _pairs_to_links(pairs.where(f"n_rare >= {min_shared:d}"))
    else:
        histories = materialise(_collect_common_histories(common_bars), "common-bars")
        pairs = _with_common_overlap(pairs, histories)
        links = union_by_name(
            [
                _pairs_to_links(
                    pairs.where(
                        f"n_common < {min_shared:d} AND n_rare + n_common >= {min_shared:d}"
                    )
                ),
                _find_common_links(
                    histories.where(f"size(bar_ids) >= {min_shared:d}"),
                    min_shared,
                    block_size,
                ),
            ]
        )
    links = materialise(links, "mirror-links")
    groups = connected_components(links.selectExpr("ticker AS a", "anchor AS b")).toDF(
        "ticker", "group_ticker"
    )
    members = groups.join(
        links.groupBy("ticker").agg(F.expr("sum(n_links) AS n_links")), "ticker"
    )
    group_sizes = groups.groupBy("group_ticker").agg(F.expr("count(*) AS group_size"))
    with_sizes = salted_join(members, group_sizes, "group_ticker", spread_by="ticker")
    return with_sizes.select("ticker", "group_ticker", "group_size", "n_links")


def _find_shared_bars(bars: DataFrame) -> DataFrame:
    """Return one row per ticker and shared bar, with the bar's ID, ticker count and minimum ticker hash."""
    comparable = bars.where("volume > 0").dropna(subset=_BAR_COLUMNS)
    shared = (
        comparable.groupBy(*_BAR_COLUMNS)
        .agg(
            F.expr("count(*) AS holders"),
            F.expr("min(xxhash64(ticker)) AS first_holder"),
        )
        .where("holders > 1")
        .withColumn("bar_id", F.monotonically_increasing_id())
    )
    return comparable.join(materialise(shared, "bar-ids"), _BAR_COLUMNS).select(
        "ticker", "bar_id", "holders", "first_holder"
    )


def _count_rare_pair_overlaps(rare_bars: DataFrame) -> DataFrame:
    return (
        rare_bars.selectExpr("bar_id", "ticker AS a")
        .join(rare_bars.selectExpr("bar_id", "ticker AS b"), "bar_id")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.expr("count(*) AS n_rare"))
    )


def _pairs_to_links(pairs: DataFrame) -> DataFrame:
    """Explode pairs into rows that each add ``n_links`` to a ticker's link count and connect it to ``anchor``."""
    return pairs.selectExpr(
        "explode(array(a, b)) AS ticker", "a AS anchor", "1L AS n_links"
    )


def _collect_common_histories(common_bars: DataFrame) -> DataFrame:
    """Collect each ticker's common bars (at most one per day) and a ``hub`` blocking key that near-duplicates tend to share."""
    return (
        common_bars.groupBy("ticker")
        .agg(
            F.expr("sort_array(collect_list(bar_id)) AS bar_ids"),
            F.expr("min(first_holder) AS hub"),
        )
        .selectExpr("*", "sha2(CAST(bar_ids AS STRING), 256) AS digest")
    )


def _with_common_overlap(pairs: DataFrame, histories: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(
            histories.selectExpr(f"ticker AS {side}", f"bar_ids AS {side}_bars"),
            side,
            "left",
        )
    return pairs.selectExpr(
        "a",
        "b",
        "n_rare",
        "coalesce(array_size(array_intersect(a_bars, b_bars)), 0) AS n_common",
    )


def _find_common_links(
    histories: DataFrame, min_shared: int, block_size: int
) -> DataFrame:
    """Find links between tickers that reach ``min_shared`` on common bars alone."""
    distinct_histories = histories.groupBy("digest", "hub").agg(
        F.expr("min(ticker) AS leader"),
        F.expr("count(*) AS copies"),
        F.expr("first(bar_ids) AS bar_ids"),
    )
    members = materialise(
        _split_hub_members(materialise(distinct_histories, "members"), min_shared),
        "families",
    )
    core_members = members.where("family.is_core")
    core_totals = core_members.groupBy("family").agg(
        F.expr("min(leader) AS anchor"), F.expr("sum(copies) AS linked")
    )
    core_links = salted_join(
        core_members, core_totals, "family", spread_by="digest"
    ).select("digest", "leader", "anchor", "linked")
    member_links = materialise(
        core_links.unionByName(_find_links_by_block(members, min_shared, block_size)),
        "member-links",
    )
    # A member's count includes all of its own tickers, so subtract one to exclude each ticker's self-link.
    link_counts = member_links.groupBy("digest", "leader").agg(
        F.expr("sum(linked) - 1 AS n_links")
    )
    ticker_links = salted_join(histories, link_counts, "digest", spread_by="ticker")
    return union_by_name(
        [
            ticker_links.selectExpr("ticker", "leader AS anchor", "n_links"),
            member_links.selectExpr("leader AS ticker", "anchor", "0L AS n_links"),
        ]
    )


def _split_hub_members(members: DataFrame, min_shared: int) -> DataFrame:
    """Split each hub's members into a core and a non-core ``family``.

    A hub's majority bars appear in more than half of its members, so there is at most one per day. Core members contain
    enough of them that any two are guaranteed to share at least ``min_shared`` bars.
    """
    hub_sizes = members.groupBy("hub").agg(F.expr("count(*) AS n_members"))
    majority_bars = (
        members.selectExpr("hub", "explode(bar_ids) AS bar_id")
        .groupBy("hub", "bar_id")
        .agg(F.expr("count(*) AS n_holders"))
        .join(hub_sizes, "hub")
        .where("2 * n_holders > n_members")
        .groupBy("hub")
        .agg(F.expr("collect_list(bar_id) AS usual"))
    )
    is_core = f"(2 * array_size(array_intersect(bar_ids, usual)) >= array_size(usual) + {min_shared:d}) IS TRUE"
    return salted_join(
        members, majority_bars, "hub", spread_by="digest", how="left"
    ).selectExpr(
        "digest",
        "leader",
        "copies",
        "bar_ids",
        f"struct(hub, {is_core} AS is_core) AS family",
    )


def _telling_bars(members: DataFrame, min_shared: int) -> DataFrame:
    """Apply prefix filtering to each family's bars, dropping the ``min_shared - 1`` that appear in the most families.

    Linked families still match on their rarest shared bar, but a bar present in every family no longer produces all
    possible pairs.
    """
    family_bars = materialise(
        members.selectExpr("family", "explode(bar_ids) AS bar_id").distinct(),
        "family-bars",
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY family ORDER BY count DESC, bar_id) AS place"
    )
    with_counts = salted_join(
        family_bars, family_bars.groupBy("bar_id").count(), "bar_id", spread_by="family"
    )
    most_frequent = with_counts.selectExpr("family", "bar_id", rank_sql).where(
        f"place < {min_shared:d}"
    )
    return materialise(
        family_bars.join(most_frequent, ["family", "bar_id"], "left_anti"),
        "telling-bars",
    )


def _find_links_by_block(
    members: DataFrame, min_shared: int, block_size: int
) -> DataFrame:
    """Compare families that share a bar, one pair of blocks at a time. Core families need no self-comparison."""
    block_counts = members.groupBy("family").agg(
        F.expr(f"ceil(count(*) / {block_size:d}) AS n_blocks")
    )
    family_bars = _telling_bars(members, min_shared).join(block_counts, "family")
    other_bars = family_bars.selectExpr(
        "bar_id", "family AS other_family", "n_blocks AS n_other_blocks"
    )
    candidate_pairs = (
        salted_join(family_bars, other_bars, "bar_id", spread_by="family")
        .where("NOT (family = other_family AND family.is_core)")
        .drop("bar_id")
        .distinct()
        .selectExpr("*", "explode(sequence(0, n_other_blocks - 1)) AS other_block")
    )
    register_pickle_by_value()
    return (
        salted_join(members, candidate_pairs, "family", spread_by="digest")
        .selectExpr(
            "digest",
            "leader",
            "copies",
            "bar_ids",
            "concat(CAST(family AS STRING), pmod(xxhash64(digest), n_blocks)) AS block",
            "concat(CAST(other_family AS STRING), other_block) AS other",
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .groupBy("low", "high")
        .applyInPandas(
            lambda pdf: _compare_blocks(pdf, min_shared),
            "digest string, leader string, anchor string, linked long",
        )
    )


def _compare_blocks(members: pd.DataFrame, min_shared: int) -> pd.DataFrame:
    """Compare two blocks, or one block with itself.

    Returns each linked member with its group anchor and the number of tickers it links to in the opposite block.
    """
    low_idx = np.flatnonzero(members["block"] == members["low"])
    high_idx = np.flatnonzero(members["block"] == members["high"])
    adjacency = (
        _count_overlaps(
            members["bar_ids"].iloc[low_idx], members["bar_ids"].iloc[high_idx]
        )
        >= min_shared
    )
    weights = members["copies"].to_numpy()
    link_counts = np.zeros(len(members), np.int64)
    link_counts[low_idx] = adjacency @ weights[high_idx]
    link_counts[high_idx] = weights[low_idx] @ adjacency
    rows, columns = np.nonzero(adjacency)
    anchors = members["leader"].to_numpy()[
        merge_roots(np.arange(len(members)), low_idx[rows], high_idx[columns])
    ]
    return members[["digest", "leader"]].assign(anchor=anchors, linked=link_counts)[
        link_counts > 0
    ]


def _count_overlaps(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the ID arrays in ``left`` and ``right``."""
    overlaps = np.zeros((len(left), len(right)), np.float32)
    if overlaps.size == 0:
        return overlaps
    shared_ids = np.intersect1d(
        np.concatenate(left.to_numpy()), np.concatenate(right.to_numpy())
    )
    for start in range(0, len(shared_ids), _BARS_PER_MATMUL):
        ids = shared_ids[start : start + _BARS_PER_MATMUL]
        overlaps += (
            _build_incidence_matrix(left, ids) @ _build_incidence_matrix(right, ids).T
        )
    return overlaps


def _build_incidence_matrix(arrays: pd.Series, ids: np.ndarray) -> np.ndarray:
    """Build a binary matrix indicating which ``ids`` each array contains. ``ids`` must be sorted."""
    values = np.concatenate(arrays.to_numpy())
    row_idx = np.repeat(np.arange(len(arrays)), arrays.map(len))
    mask = np.isin(values, ids)
    matrix = np.zeros((len(arrays), len(ids)), np.float32)
    matrix[row_idx[mask], np.searchsorted(ids, values[mask])] = 1
    return matrix
