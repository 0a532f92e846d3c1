"""Test SimHash fingerprints, masks and groups against their definitions and an all-pairs search."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from gleanery.llm import simhash
from tests.llm.corpus import documents, make_df, make_edge_case_rows, make_prose
from tests.support import assert_rows_equal, collect_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force(rows):
    hashed_docs = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in hashed_docs}
    groups = find_components(fingerprints, find_pairs_within_radius(fingerprints, 2))
    for doc_id, fp in hashed_docs:
        ids = [
            other_id
            for other_id, other_fp in hashed_docs
            if other_fp in groups[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = simhash.covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1 and min(map(int.bit_count, masks)) >= 32
    for bits in combinations(range(64), radius):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(not mask & diff_mask for mask in masks)


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 256), (2, 4), (3, 32)])
def test_preserves_connected_components_in_dense_clusters(spark, radius, max_bucket):
    rng, fingerprints = Random(radius), set()
    for size, num_flips in ((400, 5), (60, 3), (9, 2)):
        centre, noisy_bits = rng.getrandbits(64), rng.sample(range(64), 22)
        for _ in range(size):
            fingerprints.add(
                to_signed_int64(
                    centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, num_flips))
                )
            )
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint BIGINT")
    edges = collect_rows(
        simhash.connect_fingerprints(fingerprints_df, radius, max_bucket)
    )
    expected = find_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )
    assert 20 < len(set(expected.values())) < len(fingerprints) - 100
    assert find_components(fingerprints, edges) == expected


def test_near_duplicates_and_edge_case_rows(spark):
    words = make_prose(1, 900).split()
    variants = [
        " ".join([*words[: 4 * n], "edited", *words[5 * n :]]) for n in range(40)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*variants, "One two", "one\vTWO", "É", "é"], 10),
    ]
    expected = list(brute_force(rows))
    assert len({row[2] for row in expected}) + 3 < len({row[1] for row in expected})
    assert_rows_equal(simhash.near_duplicate_groups(documents(spark, rows)), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"), zip([1, None, 4, 4, -5, 6, 7, 2**62])
    )


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
