"""Tests for mirrored ticker detection and connected components against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from barwarden.operators import mirrors
from barwarden.operators.components import connected_components
from barwarden.operators.mirrors import find_mirrored_groups
from barwarden.schemas import PRICES, STRING, build_schema
from tests.frames import make_df, weekdays

DAYS = weekdays(30)


def find_neighbours_and_components(edges):
    neighbours, components = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return neighbours, components


def make_bars_df(spark, bars_by_ticker):
    rows = [
        {"ticker": ticker, "date": day, **dict.fromkeys(PRICES, price), "volume": 1}
        for ticker, bars in bars_by_ticker.items()
        for day, price in bars
    ]
    return make_df(spark, rows)


def reference_mirror_groups(bars_by_ticker):
    neighbours, groups = find_neighbours_and_components(
        (a, b)
        for a, b in combinations(bars_by_ticker, 2)
        if len(bars_by_ticker[a] & bars_by_ticker[b]) >= 5
    )
    return sorted(
        (ticker, min(group), len(group), len(neighbours[ticker]))
        for ticker, group in groups.items()
    )


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(1)
    chain = rng.sample([f"C{i}" for i in range(150)], 150)
    edges = [
        *pairwise(chain),
        *combinations("VWXYZ", 2),
        ("Z", "V"),
        ("\U0001d400", "Ａ"),
    ]
    edges_df = make_df(
        spark,
        [{"a": a, "b": b} for a, b in [*edges, ("LOOP", "LOOP")]],
        build_schema(a=STRING, b=STRING),
    )
    _, components = find_neighbours_and_components(edges)
    labels = connected_components(edges_df).collect()
    assert sorted(labels) == sorted(
        (node, min(component)) for node, component in components.items()
    )


@pytest.mark.parametrize(
    ("max_rare_holders", "block_size"), [(1000, 1024), (4, 5), (1, 1024)]
)
def test_mirror_groups_match_reference_on_every_code_path(
    spark, max_rare_holders, block_size
):
    rng, bars_by_ticker = random.Random(2), {}
    for i in range(70):
        prices = [rng.choice([1, 1, 2]), 100 + i // 2]
        bars_by_ticker[f"T{i}"] = {
            (day, rng.choice(prices)) for day in rng.sample(DAYS, rng.randint(3, 24))
        }
    bars_by_ticker |= {f"COPY{i}": bars_by_ticker[f"T{i % 4}"] for i in range(10)}
    actual = find_mirrored_groups(
        make_bars_df(spark, bars_by_ticker), 5, max_rare_holders, block_size
    )
    assert sorted(actual.collect()) == reference_mirror_groups(bars_by_ticker)


def test_groups_near_duplicate_and_partial_histories(spark):
    rng = random.Random(3)
    bars = [(day, 1) for day in DAYS]
    bars_by_ticker = {f"NEAR{i}": set(rng.sample(bars, 26)) for i in range(80)}
    bars_by_ticker |= {f"HEAD{length}": set(bars[:length]) for length in range(4, 21)}
    bars_by_ticker |= {f"TAIL{length}": set(bars[-length:]) for length in range(4, 21)}
    assert sorted(
        find_mirrored_groups(
            make_bars_df(spark, bars_by_ticker), block_size=16
        ).collect()
    ) == reference_mirror_groups(bars_by_ticker)


def test_handles_many_duplicate_histories_and_bars_shared_by_all_tickers(spark):
    bars_by_ticker = {
        f"COPY{i:04d}": [(day, 1) for day in DAYS[:6]] for i in range(5000)
    }
    bars_by_ticker |= {f"LONE{i}": [(day, 1) for day in DAYS[:4]] for i in range(5000)}
    groups = (
        find_mirrored_groups(make_bars_df(spark, bars_by_ticker))
        .groupBy("group_ticker", "group_size", "n_links")
        .count()
    )
    assert groups.collect() == [("COPY0000", 5000, 4999, 5000)]


def test_bars_shared_by_all_groups_generate_no_candidate_pairs(spark, monkeypatch):
    captured, original_fn = [], mirrors._telling_bars
    monkeypatch.setattr(
        mirrors,
        "_telling_bars",
        lambda *args: captured.append(original_fn(*args)) or captured[0],
    )
    bars_by_ticker = {
        f"F{group_id}-{copy_id}": {
            (day, 1 if day in DAYS[:4] else 10 + group_id) for day in DAYS[:6]
        }
        for group_id in range(40)
        for copy_id in range(3)
    }
    assert sorted(
        find_mirrored_groups(
            make_bars_df(spark, bars_by_ticker), max_rare_holders=2
        ).collect()
    ) == reference_mirror_groups(bars_by_ticker)
    assert captured[0].groupBy("bar_id").count().where("count > 1").isEmpty()
