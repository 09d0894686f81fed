"""Tests for SimHash grouping against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from clickloom.llm import near_duplicates
from clickloom.llm.components import component_roots
from clickloom.llm.jobs import simhash_groups
from clickloom.llm.near_duplicates import (
    SimHashConfig,
    drop_near_duplicates,
    group_fingerprints,
)
from clickloom.llm.tasks.pivots import PivotSearch, choose_pivots
from clickloom.sources.memory import create_local_df
from tests.llm.corpus import split_lowercase_words, generate_text
from tests.support import assert_same_rows, read_rows


def fingerprint(text) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def expected_component_ids(fingerprints, max_distance=4) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(bits)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def generate_nearby_fingerprints(seed, count, n_bits, n_flips) -> list[int]:
    """Generate distinct fingerprints by flipping ``n_flips`` of the same ``n_bits`` base bits."""
    rng = random.Random(seed)
    base = rng.getrandbits(64)
    positions = rng.sample(range(64), n_bits)
    return list(
        {
            base ^ sum(1 << b for b in rng.sample(positions, n_flips))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("tables", ["sample", "odd_texts"])
def test_simhash_groups_match_pairwise_comparison(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    docs = sorted(
        read_rows(data_dir, "documents"), key=lambda row: (row[0] is None, row[0] or 0)
    )
    fingerprints = [fingerprint(row[1]) for row in docs]
    groups = zip(docs, fingerprints, expected_component_ids(fingerprints))
    expected = [(row[0], f"{bits:016x}", docs[root][0]) for row, bits, root in groups]
    assert_same_rows(simhash_groups(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("n_bits", "n_flips", "max_distance"),
    [(64, 6, 4), (30, 9, 4), (12, 5, 4), (20, 7, 2), (64, 9, 8)],
)
def test_pivot_search_finds_exact_components_in_large_bucket(
    n_bits, n_flips, max_distance
):
    fingerprints = generate_nearby_fingerprints(1, 1500, n_bits, n_flips)
    search = PivotSearch(
        np.array(fingerprints, np.uint64), choose_pivots(32), max_distance
    )
    members = np.arange(len(fingerprints))
    search.connect(members, np.zeros_like(members))
    assert search.roots(members).tolist() == expected_component_ids(
        fingerprints, max_distance
    )


def test_pivots_prune_distant_pairs_and_keep_close_pairs():
    fingerprints = np.random.default_rng(0).integers(2**64, size=5000, dtype=np.uint64)
    search = PivotSearch(
        np.r_[fingerprints, fingerprints ^ np.uint64(0b10110001)], choose_pivots(32), 4
    )
    indices = np.arange(len(fingerprints))
    assert len(search.survivors(indices, indices + len(fingerprints))[0]) == len(
        fingerprints
    )
    assert len(search.survivors(indices[1:], indices[:-1])[0]) == 0


def test_splitting_oversized_buckets_preserves_components(cramped):
    fingerprints = generate_nearby_fingerprints(
        2, 250, 40, 5
    ) + generate_nearby_fingerprints(3, 100, 64, 32)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    rows = [(n, 0, bits) for n, bits in enumerate(signed)]
    fingerprints_df = create_local_df(
        cramped, rows, "doc_id long, text_hash long, fingerprint long"
    )
    config = SimHashConfig(max_bucket=40)
    bucket_sizes_df = (
        near_duplicates._build_candidate_buckets(fingerprints_df, config)
        .groupBy("bucket")
        .count()
    )
    assert max(size for _, size in bucket_sizes_df.collect()) <= 40
    groups_df = group_fingerprints(fingerprints_df, config).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups_df, list(enumerate(expected_component_ids(fingerprints))))


def test_component_roots_for_long_path_and_star_graphs(cramped):
    path = random.Random(4).sample(range(-100, 200), 300)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(900, leaf) for leaf in range(500, 600)] * 2
    roots_df = component_roots(
        create_local_df(cramped, edges, "node long, parent long")
    )
    expected = [(n, -100) for n in range(-99, 200)] + [
        (n, 500) for n in [*range(501, 600), 900]
    ]
    assert_same_rows(roots_df, expected)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (2, generate_text(1), "b"),
        (2, generate_text(1), "a"),
        (3, generate_text(1), "c"),
        (3, generate_text(2), "d"),
    ]
    rows += [
        (None, generate_text(2), "e"),
        (None, generate_text(3), "f"),
        (8, None, "g"),
        (9, " ", "h"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_local_df(spark, rows, "doc_id long, text string, tag string")
    )
    assert sorted(row.tag for row in deduplicated_df.collect()) == ["a", "d", "f", "g"]
