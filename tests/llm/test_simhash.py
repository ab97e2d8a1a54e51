"""Tests for the pivot-based SimHash search against brute-force pairwise comparison."""

from itertools import accumulate, combinations
from operator import xor

import numpy as np
import pytest

from catchment.llm.simhash import (
    build_similarity_edges,
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from catchment.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    find_hamming_components,
    generate_random_text,
    simhash,
)
from tests.support import to_multiset, create_df


def generate_fingerprints(rng):
    centre = rng.getrandbits(64)
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(2, 6)))
        for _ in range(500)
    ]
    chain = accumulate(
        (3 << bit for bit in range(0, 64, 2)), xor, initial=rng.getrandbits(64)
    )
    return np.array(
        sorted({*cluster, *chain, *(rng.getrandbits(64) for _ in range(300))}),
        np.uint64,
    )


@pytest.mark.parametrize("distance", [1, 2, 5])
def test_pivot_pruning_keeps_all_close_pairs(dice, distance):
    fingerprints = generate_fingerprints(dice)
    cells = np.array([dice.randrange(2) for _ in fingerprints])
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if cells[a] == cells[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    assert (
        to_multiset(
            map(
                sorted,
                zip(*find_close_pairs(cells, fingerprints, distance), strict=True),
            )
        )
        == to_multiset(expected)
        != to_multiset([])
    )


@pytest.mark.parametrize(("distance", "max_cell"), [(2, 1_024), (2, 8), (3, 30)])
def test_splitting_oversized_cells_preserves_connected_components(
    spark, dice, distance, max_cell
):
    fingerprints = generate_fingerprints(dice).view(np.int64).tolist()
    edges_df = build_similarity_edges(
        create_df(spark, "fingerprint bigint", zip(fingerprints)),
        materialize,
        distance,
        max_cell,
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_hamming_components(fingerprints, distance)


def test_groups_exact_duplicates_near_duplicates_and_edge_case_texts(spark, dice):
    original = generate_random_text(dice, 3_000)
    texts = [
        f"{original} {generate_random_text(dice, n_extra_words)}"
        for n_extra_words in range(0, 120, 6)
    ]
    texts += [
        original.upper(),
        "É a",
        "é A",
        "É  A",
        "a b c",
        "a a a a b",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    fingerprints = list(map(simhash, texts))
    groups = find_hamming_components(fingerprints, 2)
    expected = [
        (doc_id, fingerprint, min(map(fingerprints.index, groups[fingerprint])))
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    rows = find_near_duplicate_groups(documents(spark, texts)).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == to_multiset(expected)
    assert 1 < len(groups[fingerprints[0]]) < 20


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (4, "a b"),
        (4, "a b"),
        (4, "c d"),
        (9, "C D"),
        (None, "e"),
        (None, "e"),
        (1, None),
        (2, ""),
    ]
    assert to_multiset(drop_near_duplicates(documents(spark, rows))) == to_multiset(
        [(4, "a b"), (4, "c d"), (None, "e"), (1, None)]
    )
