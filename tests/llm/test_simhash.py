"""Tests for SimHash fingerprints and duplicate groups against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from barwarden.llm.covering_lsh import CoveringLsh
from barwarden.llm.simhash import compute_fingerprints, find_simhash_duplicates
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    generate_text,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + width]), 42) for start in starts
    ]
    return to_signed_int64(
        sum(
            (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def group_by_hamming_distance(codes, radius):
    groups = {code: {code} for code in codes}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_simhash_groups(rows, width, radius=4):
    fingerprints = [(doc_id, reference_simhash(text, width)) for doc_id, text in rows]
    groups = group_by_hamming_distance([code for _, code in fingerprints], radius)
    min_id_by_code = {
        code: min(
            (
                doc_id
                for doc_id, doc_code in fingerprints
                if doc_code in group and doc_id is not None
            ),
            default=None,
        )
        for code, group in groups.items()
    }
    return [
        (doc_id, code, min_id_by_code[code], doc_id == min_id_by_code[code])
        for doc_id, code in fingerprints
    ]


@pytest.mark.parametrize("radius", range(5))
def test_codes_within_radius_collide_under_at_least_one_mask(radius):
    positions = np.array(list(combinations(range(64), radius)), np.int64)
    differences = (1 << positions).sum(axis=1)
    masks = CoveringLsh(radius).masks()
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert np.bitwise_count(masks.view(np.uint64)).min() >= 32


@pytest.mark.parametrize(("radius", "crowd"), [(4, 2048), (4, 3), (3, 1)])
def test_components_match_reference_with_and_without_oversized_buckets(
    spark, radius, crowd
):
    rng = random.Random(crowd)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(48, 64), rng.randint(2, 7)))
        for _ in range(400)
    )
    codes = sorted({to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks})
    expected = [
        (code, min(group))
        for code, group in group_by_hamming_distance(codes, radius).items()
        if len(group) > 1
    ]
    assert len(codes) / 3 < len(expected) < len(codes)
    components_df = CoveringLsh(radius, crowd).components(
        spark.createDataFrame(pa.table({"code": codes}))
    )
    assert sorted(components_df.collect()) == expected


def test_groups_match_reference_for_duplicates_variants_and_edge_cases(spark):
    rng = random.Random(1)
    rows = [*EDGE_CASE_ROWS, (-7, "one two"), (-7, "Two shingles tie on most bits")]
    for n in range(150):
        words = generate_text(n % 10, 600).split(" ")
        for _ in range(n % 7):
            words[rng.randrange(len(words))] = "edited"
        rows.append((None if n == 20 else n, rng.choice([" ", "\t\n"]).join(words)))
    expected = reference_simhash_groups(rows, width=5)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) > 20
    assert sorted_rows(
        find_simhash_duplicates(make_documents_df(spark, rows))
    ) == sorted_rows(expected)


def test_fingerprint_equals_hash_for_single_shingle_and_zero_for_blank_text(spark):
    fingerprints = dict(
        compute_fingerprints(
            make_documents_df(spark, [(1, " Née\tSO "), (2, None), (3, " ")])
        ).collect()
    )
    assert fingerprints == {
        1: spark.sql("SELECT xxhash64('née so')").first()[0],
        2: 0,
        3: 0,
    }
    assert compute_fingerprints(make_documents_df(spark, [(4, "")])).collect() == [
        (4, 0)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_duplicates(make_documents_df(spark, [])).collect() == []
