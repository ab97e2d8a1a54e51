"""Tests for Block-Max WAND search against exhaustive scoring, and leak detection on synthetic documents."""

import numpy as np
import pytest

from catchment.llm.block_max import BlockMaxIndex
from catchment.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    with_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_text,
)
from tests.support import to_multiset, create_df


def items(spark, texts):
    return create_df(spark, "item_id bigint, text string", enumerate(texts))


def get_leaked_item_ids(leaks_df):
    return [
        [leak.item_id for leak in leaks]
        for leaks in collect_by_doc_id(leaks_df, "leaks")
    ]


@pytest.mark.parametrize("threshold", [0.05, 1.0, 2.5, 4.0])
def test_search_returns_all_entries_meeting_threshold(threshold):
    rng = np.random.default_rng(3)
    term_probs = 1 / np.arange(1, 201)[:, None] ** 0.7
    impacts = rng.random((200, 300)) * (rng.random((200, 300)) < term_probs)
    query_terms = rng.random((1_500, 200)) < 0.1
    index = BlockMaxIndex(*impacts.nonzero(), impacts[impacts.nonzero()])
    hits = list(index.search(*query_terms.nonzero(), threshold))
    scores = query_terms @ impacts
    assert (
        sorted([query, entry] for query, entry, _ in hits)
        == np.argwhere(scores >= threshold).tolist()
        != []
    )
    assert np.allclose(
        [score for *_, score in hits],
        [scores[query, entry] for query, entry, _ in hits],
    )


@pytest.mark.parametrize("max_index_words", [1_000_000, 900])
def test_detects_injected_items_at_any_offset(spark, dice, max_index_words):
    benchmark = [
        generate_random_text(dice, length) for length in [8, 64, 65, 400, *[30] * 36]
    ]
    contaminated = [
        f"{generate_random_text(dice, 3 * i)} {benchmark[i % 40]} {generate_random_text(dice, i)}"
        for i in range(130)
    ]
    edited_words = benchmark[5].split()
    edited_words[9::10] = ["changed"] * 3
    obfuscated = [
        benchmark[4].upper().replace(" ", "!!\n"),
        " ".join(edited_words),
        f"{generate_random_text(dice, 150_000)} {benchmark[6]}",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        generate_random_text(dice, 5_000),
        " ".join(reversed(benchmark[7].split())),
        benchmark[8][:40],
    ]
    docs_df = documents(spark, contaminated + obfuscated + clean)
    config = LeakSearchConfig(max_index_words=max_index_words)

    expected = [[i % 40] for i in range(130)] + [[4], [5], [6]] + [[]] * len(clean)
    assert (
        get_leaked_item_ids(with_leaks(docs_df, items(spark, benchmark), config))
        == expected
    )
    assert to_multiset(
        drop_contaminated(docs_df, items(spark, benchmark), config).select("text")
    ) == to_multiset(zip(clean))


def test_question_and_answer_overlap_are_computed_separately(spark):
    question = "Which river runs through the old town of Velmora?"
    answer = "The Ashby"
    docs_df = documents(
        spark,
        [
            f"{question} It is the Ashby.",
            f"Quiz: {question} Guess!",
            f"{answer} is long.",
        ],
    )
    qa_df = create_df(
        spark,
        "item_id bigint, question string, answer string",
        [(0, question, answer), (1, None, None)],
    )
    for benchmark_df in (qa_df, items(spark, [f"{question} {answer}"])):
        leaks_per_doc = collect_by_doc_id(with_leaks(docs_df, benchmark_df), "leaks")
        overlaps = [
            [(leak.question_overlap, leak.answer_overlap) for leak in leaks]
            for leaks in leaks_per_doc
        ]
        assert overlaps == [[(1, 1)], [(1, 0)], []]


def test_handles_null_duplicate_and_tied_items(spark, dice):
    item = generate_random_text(dice, 20)
    benchmark_df = create_df(
        spark,
        "item_id bigint, text string",
        [(2, item), (2, item), (None, item), (1, item), (3, None)],
    )
    docs_df = documents(spark, [item, "clean"])
    assert get_leaked_item_ids(with_leaks(docs_df, benchmark_df)) == [[None, 1, 2], []]
    assert get_leaked_item_ids(with_leaks(docs_df, items(spark, ["", "?!"]))) == [
        [],
        [],
    ]
    assert get_leaked_item_ids(with_leaks(docs_df, items(spark, []))) == [[], []]
