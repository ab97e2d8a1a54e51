"""Exact token counts from a byte-pair encoding (BPE) tokenizer compiled into two finite-state transducers.

The first reads character classes and marks the piece boundaries of the pre-tokenizer's split pattern. The second
reads the bytes of each piece and outputs the change in token count per byte. Tokens are never materialized, and
the running time is linear in the text length regardless of word length. Both transducers process chunks in
parallel, as described in ``transducers``. Counting requires no shuffle.
"""

import json
import os
import re
import sys
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from enum import Enum, IntEnum
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from catchment.llm.batches import (
    to_code_points,
    chunk_texts,
    counts_to_offsets,
    per_text,
)
from catchment.llm.transducers import Transducer

# The tokenizer configuration that the transducers implement.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PIECE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
END_OF_WORD_SUFFIX = "</w>"

# Offset added to the last byte of a piece to encode it as a distinct end-of-word symbol.
LAST_BYTE = 256

Char = IntEnum("Char", "SPACE DIGIT OTHER QUOTE LETTER STMD RV E L", start=0)
Piece = Enum("Piece", "NONE LETTERS OTHERS QUOTE QUOTE_RV QUOTE_L")
CONTRACTION_CHARS = {
    "'": Char.QUOTE,
    "stmd": Char.STMD,
    "rv": Char.RV,
    "e": Char.E,
    "l": Char.L,
}
# Output flags of the pre-tokenizer transducer: a piece ended one character back, or two characters back.
ENDED, ENDED_EARLIER = 1, 2


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without BOS/EOS tokens, truncation or padding.

    The file is read from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable. It must define
    a lowercasing BPE tokenizer with an end-of-word suffix; otherwise ValueError is raised. A special token in the
    text counts as one token. Null, empty and blank texts have 0 tokens. Rows are counted independently, so ids may
    be null or duplicated.
    """
    definition = Path(
        tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text("utf-8")
    _validate_tokenizer_definition(json.loads(definition))
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    token_counts = per_text(
        docs.sparkSession,
        lambda texts: pa.array(
            _get_token_counter(broadcast_definition.value).count(texts)
        ),
        "long",
    )
    return docs.withColumn("n_tokens", token_counts)


class TokenCounter:
    """Counts tokens using the transducers and character lookup tables for one tokenizer definition."""

    def __init__(self, definition: dict):
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._pieces = Transducer(_pretokenizer_step, Piece.NONE, len(Char))
        self._merges = Transducer(
            BpeMergeRules(_parse_merges(definition)).step, (), 2 * LAST_BYTE
        )
        self._lower = np.zeros(sys.maxunicode + 1, np.uint32)
        self._classes = np.full(sys.maxunicode + 1, -1, np.int8)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        plain_texts, special_counts = zip(
            *(self._special.subn(" ", text) for text in texts.to_pylist()), strict=True
        )
        counts = np.array(special_counts, np.int64)
        for text_indices, chunks in chunk_texts(plain_texts):
            np.add.at(counts, text_indices, self._count_plain(chunks))
        return counts

    def _count_plain(self, texts: list[str]) -> np.ndarray:
        normalized_texts = [_normalize_nfc(text) + " " for text in texts]
        code_points, char_classes = self._lowered(
            to_code_points("".join(normalized_texts))
        )

        boundary_flags = self._pieces.outputs(char_classes)
        is_piece_end = np.zeros(len(code_points), bool)
        is_piece_end[:-1] = boundary_flags[1:] & ENDED
        is_piece_end[:-2] |= boundary_flags[2:] & ENDED_EARLIER > 0

        symbols = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        ).astype(np.int16)
        char_starts = np.append(np.flatnonzero(symbols & 0xC0 != 0x80), len(symbols))
        symbols[
            char_starts[1:][is_piece_end & (char_classes != Char.SPACE)] - 1
        ] += LAST_BYTE
        text_starts = char_starts[
            counts_to_offsets([len(text) for text in normalized_texts])[:-1]
        ]
        return np.add.reduceat(
            self._merges.outputs(symbols), text_starts, dtype=np.int64
        )

    def _lowered(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowercase and classify each character using the tokenizer's Unicode tables, as tables vary by version."""
        for code_point in np.unique(
            code_points[self._classes[code_points] < 0]
        ).tolist():
            lowercase = normalizers.Lowercase().normalize_str(chr(code_point))
            self._classes[code_point] = char_class = _classify_char(lowercase)
            self._lower[code_point] = ord(
                " " if char_class == Char.SPACE else lowercase
            )
        return self._lower[code_points], self._classes[code_points]


class BpeMergeRules:
    """Left-to-right byte-pair encoding, expressed as a transducer step function.

    Appending a byte can only extend the last token to the left: it merges with a token that ends where it starts,
    provided that merge ranks before the one that would merge that token into its left neighbour. A state is
    therefore the set of pending merges. Each holds a left token, the symbols read since that token ended, the
    maximum rank at which it is still unmerged, and the number of tokens before it minus the current total. Token
    length is bounded, so the number of states is finite. The output is the change in token count, which may be
    negative.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._ranks_ahead = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            for length in range(len(right)):
                self._ranks_ahead[left, sys.intern(right[:length])].append(rank)

    def step(self, state: tuple, symbol: int) -> tuple[tuple, int]:
        """Consume one symbol and return the pending merges and the change in token count."""
        if symbol == ord(" "):
            return (), 0
        sentinel_rank = len(self._ranks)
        token, token_offset = chr(symbol), 0
        pending_merges = [
            (left, sys.intern(right_prefix + token), max_rank, offset)
            for left, right_prefix, max_rank, offset in state
        ]
        while applicable_merges := [
            (rank, left, offset)
            for left, right_prefix, max_rank, offset in pending_merges
            if right_prefix == token
            and (rank := self._ranks.get((left, right_prefix), sentinel_rank))
            <= max_rank
        ]:
            rank, left, offset = min(applicable_merges)
            pending_merges.append((token, "", rank - 1, token_offset))
            token, token_offset = sys.intern(left + token), offset
        pending_merges.append((token, "", sentinel_rank - 1, token_offset))

        count_delta, next_state = token_offset + 1, []
        for left, right_prefix, max_rank, offset in pending_merges:
            ranks = self._ranks_ahead.get((left, right_prefix), ())
            if n_eligible := bisect_right(ranks, max_rank):
                next_state.append(
                    (left, right_prefix, ranks[n_eligible - 1], offset - count_delta)
                )
        return tuple(next_state), count_delta


def _pretokenizer_step(piece: Piece, char: int) -> tuple[Piece, int]:
    """Step through ``PIECE_PATTERN``. A failed contraction reports the boundary after its quote one character late."""
    if piece is Piece.QUOTE and char in (Char.STMD, Char.RV, Char.L):
        return {Char.STMD: Piece.NONE, Char.RV: Piece.QUOTE_RV, Char.L: Piece.QUOTE_L}[
            char
        ], 0
    if (piece, char) in ((Piece.QUOTE_RV, Char.E), (Piece.QUOTE_L, Char.L)):
        return Piece.NONE, 0
    if piece in (Piece.QUOTE_RV, Piece.QUOTE_L):
        next_state, boundary_flags = _pretokenizer_step(Piece.LETTERS, char)
        return next_state, boundary_flags | ENDED_EARLIER
    if char >= Char.LETTER:
        return Piece.LETTERS, 0 if piece is Piece.LETTERS else ENDED
    if char in (Char.OTHER, Char.QUOTE) and piece in (Piece.OTHERS, Piece.QUOTE):
        return Piece.OTHERS, 0
    return {Char.OTHER: Piece.OTHERS, Char.QUOTE: Piece.QUOTE}.get(
        char, Piece.NONE
    ), ENDED


def _classify_char(char: str) -> Char:
    for class_chars, char_class in CONTRACTION_CHARS.items():
        if char in class_chars:
            return char_class
    pieces = _build_pretokenizer().pre_tokenize_str(f"a{char}{char}a")
    return {1: Char.LETTER, 2: Char.SPACE, 3: Char.OTHER, 4: Char.DIGIT}[len(pieces)]


def _normalize_nfc(text: str) -> str:
    """Normalize to NFC and expand U+0130, the only uppercase letter whose lowercase form has two characters."""
    normalized = (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )
    return normalized.replace("İ", "i̇")


def _parse_merges(definition: dict) -> list[tuple[str, str]]:
    """Return the merges in rank order, one character per symbol. The file maps unprintable bytes to U+0100 and up."""
    unprintable_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = dict(enumerate(unprintable_bytes, start=0x100))

    def to_symbols(token: str) -> str:
        decoded = token.removesuffix(END_OF_WORD_SUFFIX).translate(byte_decoder)
        return sys.intern(
            decoded[:-1] + chr(ord(decoded[-1]) + LAST_BYTE)
            if token.endswith(END_OF_WORD_SUFFIX)
            else decoded
        )

    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in definition["model"]["merges"]
    )
    return [(to_symbols(left), to_symbols(right)) for left, right in merges]


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        definition["normalizer"] != {"type": "Sequence", "normalizers": NORMALIZERS}
        or definition["pre_tokenizer"]
        != {"type": "Sequence", "pretokenizers": PRE_TOKENIZERS}
        or (model["type"], model.get("end_of_word_suffix"))
        != ("BPE", END_OF_WORD_SUFFIX)
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only lower-casing byte-pair tokenizers with word ends can be compiled"
        )
    vocab = set(map(chr, range(2 * LAST_BYTE)))
    for left, right in _parse_merges(definition):
        if left not in vocab or right not in vocab or left + right in vocab:
            raise ValueError(
                "every merge must make a new token from those of earlier merges"
            )
        vocab.add(left + right)


@lru_cache(maxsize=1)
def _build_pretokenizer() -> pre_tokenizers.Split:
    return pre_tokenizers.Split(Regex(PIECE_PATTERN), "removed", invert=True)


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    """Return a counter cached per Python worker, so compiled transitions are reused across tasks."""
    return TokenCounter(json.loads(definition))
