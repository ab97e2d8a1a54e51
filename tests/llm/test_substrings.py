"""Tests for the suffix automaton and substring deduplication against brute-force references."""

import pytest

from catchment.llm.substrings import SubstringDedupConfig, remove_repeats
from catchment.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_dedup_words,
    generate_random_text,
    split_words,
)
from tests.support import to_multiset


def assert_dedup_matches_brute_force(spark, rows, config):
    deduped_rows = remove_repeats(documents(spark, rows), config).collect()
    expected = brute_force_dedup_words(rows, config.window_words)
    actual = to_multiset(
        (row.doc_id, row.n_words, row.n_removed, *split_words(row.text))
        for row in deduped_rows
    )
    assert actual == to_multiset(
        (doc_id, n_words, n_words - len(kept_words), *kept_words)
        for doc_id, n_words, kept_words in expected
    )


def test_matching_statistics_return_longest_match_within_single_passage(dice):
    for _ in range(200):
        *passages, text = (
            "".join(dice.choices("abc", k=dice.randrange(25))) for _ in range(4)
        )
        automaton = SuffixAutomaton(
            [char.encode() for char in passage] for passage in passages
        )
        expected = [
            max(
                length
                for length in range(end + 1)
                if any(text[end - length : end] in p for p in passages)
            )
            for end in range(1, len(text) + 1)
        ]
        assert automaton.matching_statistics(char.encode() for char in text) == expected


@pytest.mark.parametrize("max_broadcast_bytes", [0, 20_000])
def test_dedup_handles_false_positive_anchors_from_small_vocabulary(
    spark, dice, max_broadcast_bytes
):
    rows = [
        (
            dice.randrange(-20, 60),
            generate_random_text(dice, dice.randrange(80), vocabulary=4),
        )
        for _ in range(120)
    ]
    config = SubstringDedupConfig(
        6, 3, shard_anchors=16, task_words=300, max_broadcast_bytes=max_broadcast_bytes
    )
    assert_dedup_matches_brute_force(spark, rows, config)


def test_dedup_handles_duplicates_shared_passages_and_edge_case_rows(spark, dice):
    passage = generate_random_text(dice, 60)
    long_text = generate_random_text(dice, 120_000)
    texts = [
        f"{generate_random_text(dice, n)}\n{passage[: 4 * n]}\t{generate_random_text(dice, 20)}"
        for n in range(100)
    ]
    texts += [passage] * 150 + [
        long_text,
        long_text[300_000:],
        "echo " * 500,
        "echo " * 13,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(dice.sample(range(10_000), len(texts)), texts, strict=True))
    assert_dedup_matches_brute_force(
        spark,
        [*rows, *rows[:110], (None, passage), (None, passage)],
        SubstringDedupConfig(),
    )


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    docs_df = documents(spark, ["a b c d", " x\ta  b c\nd y\n\nb c d", None])
    rows = sorted(
        remove_repeats(docs_df, SubstringDedupConfig(window_words=3)).collect()
    )
    assert [row.text for row in rows] == ["a b c d", " x\ty\n\n", None]
    assert [list(map(tuple, row.removed_spans)) for row in rows] == [
        [],
        [(1, 5), (6, 9)],
        [],
    ]
