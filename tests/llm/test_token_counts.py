"""Tests that token counts from the compiled transducers match the tokenizer library."""

from itertools import product

import numpy as np
import pytest

from catchment.llm.jobs import TOKENIZER_FILE
from catchment.llm.token_counts import with_token_counts
from catchment.llm.transducers import Transducer
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents

FRAGMENTS = [
    *"'srelvtdm aA1!.\n",
    "'ll",
    "'re",
    "Σ",
    "İ",
    "é",
    "Ω",
    "\u0085",
    "\x1c",
    "½",
    "한",
    "😀",
    "the",
]


def assert_token_counts_match(spark, tokenizer, texts):
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert collect_by_doc_id(
        with_token_counts(documents(spark, texts), TOKENIZER_FILE), "n_tokens"
    ) == list(map(len, expected))


@pytest.mark.parametrize("max_states", [2, 100])
def test_scan_is_correct_for_non_synchronizing_transducer(dice, max_states):
    transducer = Transducer(
        lambda state, symbol: ((state + symbol) % 7, state - 3), 0, 5, max_states
    )
    for length in (0, 1, 64, 65, 3_000):
        symbols = np.array(dice.choices(range(5), k=length), np.int16)
        assert (
            transducer.outputs(symbols).tolist()
            == ((np.cumsum(symbols) - symbols) % 7 - 3).tolist()
        )


def test_counts_match_for_contractions_in_all_contexts(spark, tokenizer):
    assert_token_counts_match(
        spark, tokenizer, ["".join(chars) for chars in product("'srel!1 ", repeat=5)]
    )


def test_counts_match_for_edge_cases_special_tokens_and_multi_chunk_words(
    spark, tokenizer, dice
):
    special_token_texts = [
        "<|endoftext|>",
        "a<|startoftext|><|endoftext|≯b",
        "<|ENDOFTEXT|>",
        "'<|endoftext|>s",
    ]
    repeated_texts = [
        unit * count
        for unit in ("a", "!", "ha", "-", "😂", "the")
        for count in (63, 64, 65, 1_001)
    ]
    long_word = "".join(dice.choices("etaoinshr", k=20_000))
    assert_token_counts_match(
        spark,
        tokenizer,
        [
            *EDGE_CASE_TEXTS,
            *special_token_texts,
            *repeated_texts,
            long_word,
            "Some more words. " * 80_000,
        ],
    )


def test_counts_match_for_random_character_and_token_sequences(spark, tokenizer, dice):
    tokens = sorted(token.removesuffix("</w>") for token in tokenizer.get_vocab())
    unicode_chars = [
        chr(code_point)
        for code_point in range(0x2_0000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(dice.choices(alphabet, k=12))
        for alphabet in (FRAGMENTS, tokens, unicode_chars)
        for _ in range(2_000)
    ]
    assert_token_counts_match(spark, tokenizer, texts)


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        with_token_counts(documents(spark, ["a"]), "byte_bpe_50k.json")
