"""Detect training documents that are contaminated with benchmark items.

Benchmark items are indexed with BM25, and every passage of every document is used as a query. A passage retrieves
all items for which it reaches a minimum fraction of the item's self-score (the score of its own text). Each
candidate is then verified by the exact n-gram overlap of its question and answer with the document. Case and
punctuation are ignored throughout.

The index is broadcast, so the corpus is never shuffled. A benchmark that is too large for one index is split into
partitions that share global statistics, and each partition takes one pass over the corpus.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    lit,
    pmod,
    regexp_substr,
    size,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from catchment.llm.batches import (
    sorted_unique,
    counts_to_offsets,
    counts_to_group_ids,
    per_text,
    split_words,
)
from catchment.llm.block_max import BlockMaxIndex
from catchment.llm.documents import sanitize_text
from catchment.operators.joins import semi_join
from catchment.sources.scratch import materialize

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Patterns that extract the question from a single-text item. The answer starts after the last question mark or
# "Answer:" that is followed by a word. If there is none, the last sentence is the answer.
QUESTION_PATTERNS = (
    r"(?is)\A.*(?:\?|\banswer\s*:)(?=.*[\p{L}\p{N}])",
    r"(?s)\A.*[.!]\s(?=.*[\p{L}\p{N}])",
)

_SCORE_FIELDS = ("overlap", "bm25_share", "question_overlap", "answer_overlap")
_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64()} | dict.fromkeys(_SCORE_FIELDS, pa.float64()))
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and size limits for leak detection.

    Items are split into index entries of at most ``entry_words`` words. Passages are twice as long and overlap by
    half, so a copied entry is fully contained in one of them. A passage's BM25 score must reach ``min_share`` of
    the entry's self-score. An item word is matched if it is part of an n-gram of ``run_words`` words that also
    occurs in the document; a shorter question or answer must match in full. An item has leaked if the fraction of
    matched words is at least ``min_overlap``.
    """

    entry_words: int = 64
    min_share: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.5
    max_index_words: int = 1_000_000


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a ``leaks`` column of verified items, sorted by ``overlap`` descending and then by ``item_id``.

    The benchmark needs an ``item_id`` column and either ``question`` and ``answer`` or a single ``text``. Items
    without words are ignored, duplicates count once, and the overlap of a missing question or answer is null. Each
    document is checked independently on its full text, so ids may be null or duplicated. A null or empty text has
    no leaks.
    """
    result_df = docs.withColumn("leaks", array().cast(from_arrow_type(_LEAKS_TYPE)))
    for i, leaks in enumerate(_iter_leak_columns(benchmark, config)):
        result_df = (materialize(result_df) if i else result_df).withColumn(
            "leaks", concat("leaks", leaks)
        )
    ranked = transform(
        "leaks",
        lambda leak: struct((-leak["overlap"]).alias("rank"), leak.alias("leak")),
    )
    return result_df.withColumn("leaks", sort_array(ranked)["leak"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows for which ``with_leaks`` finds no leaks, with the schema unchanged."""
    for i, leaks in enumerate(_iter_leak_columns(benchmark, config)):
        docs = (materialize(docs) if i else docs).where(size(leaks) == 0)
    return docs


class BenchmarkIndex:
    """BM25 index over a partition of the benchmark, with impact scores normalised by each entry's self-score."""

    def __init__(
        self,
        items: pa.Table,
        doc_freqs: pa.Table,
        n_items: int,
        mean_length: float,
        config: LeakSearchConfig,
    ):
        self._search = config
        self._ids = items["item_id"].to_pylist()
        self._vocabulary = doc_freqs["word"].combine_chunks()
        self._terms = self._term_numbers(items["words"].combine_chunks().flatten())
        lengths = pc.list_value_length(items["words"]).to_numpy()
        self._starts = counts_to_offsets(lengths)
        self._question_words = items["n_asked"].to_numpy()

        item_idx = counts_to_group_ids(lengths)
        n_entries = -(-lengths // config.entry_words)
        position = np.arange(len(item_idx)) - self._starts[item_idx]
        entry_idx = (
            counts_to_offsets(n_entries)[item_idx]
            + position * n_entries[item_idx] // lengths[item_idx]
        )
        self._entry_items = counts_to_group_ids(n_entries)

        postings, tf = np.unique(
            self._terms * len(self._entry_items) + entry_idx, return_counts=True
        )
        terms, entries = np.divmod(postings, len(self._entry_items))
        doc_freq = doc_freqs["count"].to_numpy()[terms]
        idf = np.log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))
        scores = (
            idf
            * tf
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * np.bincount(entry_idx)[entries] / mean_length))
        )
        self._index = BlockMaxIndex(
            terms, entries, scores / np.bincount(entries, scores)[entries]
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the verified leaks for each text."""
        words, counts = _tokenize_normalized(texts)
        terms = self._term_numbers(words)
        offsets = counts_to_offsets(counts)
        leaks_by_text = [[] for _ in range(len(texts))]
        for text_idx, scores in self._retrieve(terms, counts).items():
            doc_ngrams = _Runs(
                terms[offsets[text_idx] : offsets[text_idx + 1]].tolist()
            )
            candidates = (
                self._overlaps(i, doc_ngrams) | {"bm25_share": min(score, 1.0)}
                for i, score in scores.items()
            )
            leaks_by_text[text_idx] = [
                leak
                for leak in candidates
                if leak["overlap"] >= self._search.min_overlap
            ]
        return pa.array(leaks_by_text, _LEAKS_TYPE)

    def _retrieve(
        self, terms: np.ndarray, counts: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Return each text's candidate items with their highest normalised BM25 score across its passages."""
        stride = self._search.entry_words
        n_passages = np.maximum(-(-counts // stride) - 1, 1)
        in_vocab = np.flatnonzero(terms >= 0)
        text_idx = counts_to_group_ids(counts)[in_vocab]
        chunk = (in_vocab - counts_to_offsets(counts)[text_idx]) // stride
        offset = counts_to_offsets(n_passages)[text_idx]
        passages = (
            offset + np.maximum(chunk - 1, 0),
            offset + np.minimum(chunk, n_passages[text_idx] - 1),
        )
        pairs = sorted_unique(
            np.concatenate([passage << 32 | terms[in_vocab] for passage in passages])
        )

        scores_by_text = defaultdict(dict)
        passage_to_text = counts_to_group_ids(n_passages)
        for passage, entry_idx, score in self._index.search(
            pairs >> 32, pairs & 0xFFFFFFFF, self._search.min_share
        ):
            best_scores = scores_by_text[passage_to_text[passage]]
            item_idx = self._entry_items[entry_idx]
            best_scores[item_idx] = max(score, best_scores.get(item_idx, 0))
        return scores_by_text

    def _overlaps(self, item_idx: int, doc_ngrams: "_Runs") -> dict:
        terms = self._terms[
            self._starts[item_idx] : self._starts[item_idx + 1]
        ].tolist()
        split = self._question_words[item_idx]
        parts = {"question_overlap": terms[:split], "answer_overlap": terms[split:]}
        match_counts = {
            name: doc_ngrams.covered(part, self._search.run_words)
            for name, part in parts.items()
            if part
        }
        overlaps = {
            name: count / len(parts[name]) for name, count in match_counts.items()
        }
        return {
            "item_id": self._ids[item_idx],
            "overlap": sum(match_counts.values()) / len(terms),
            **overlaps,
        }

    def _term_numbers(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )


class _Runs(dict):
    """Lazily built cache of a document's n-gram sets, keyed by n-gram length."""

    def __init__(self, terms: Sequence[int]):
        self._terms = terms

    def __missing__(self, n: int) -> set[tuple]:
        return self.setdefault(n, set(_iter_ngrams(self._terms, n)))

    def covered(self, terms: Sequence[int], ngram_size: int) -> int:
        """Count the terms of a question or answer that are covered by n-grams also found in the document."""
        n = min(ngram_size, len(terms))
        match_starts = [
            start
            for start, ngram in enumerate(_iter_ngrams(terms, n))
            if ngram in self[n]
        ]
        return len({start + offset for start in match_starts for offset in range(n)})


def _iter_ngrams(terms: Sequence[int], n: int) -> Iterator[tuple]:
    return zip(*(terms[offset:] for offset in range(n)), strict=False)


def _iter_leak_columns(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[Column]:
    """Index each benchmark partition and yield a column with the document's leaks from that partition."""
    items_df = materialize(_tokenize_benchmark(benchmark))
    length = size("words")
    agg_exprs = F.count("*"), F.sum(length), F.sum(ceil(length / config.entry_words))
    n_items, n_words, n_entries = items_df.agg(*agg_exprs).first()
    doc_freqs_df = (
        items_df.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    n_partitions = math.ceil((n_words or 0) / config.max_index_words)
    for partition_id in range(n_partitions):
        partition_df = items_df.where(
            pmod(xxhash64("item_id", "words"), lit(n_partitions)) == partition_id
        )
        vocabulary = semi_join(
            doc_freqs_df, partition_df.select(explode("words").alias("word")), "word"
        ).toArrow()
        if len(vocabulary):
            tables = partition_df.toArrow().sort_by("item_id"), vocabulary.sort_by(
                "word"
            )
            yield _build_leak_column(
                benchmark.sparkSession,
                BenchmarkIndex(*tables, n_items, n_words / n_entries, config),
            )


def _build_leak_column(spark: SparkSession, index: BenchmarkIndex) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    return per_text(
        spark,
        lambda texts: broadcast_index.value.leaks(texts),
        from_arrow_type(_LEAKS_TYPE),
    )


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Tokenize items into ``words`` and deduplicate them. The first ``n_asked`` words are the question."""
    if {"question", "answer"} <= set(benchmark.columns):
        question = col("question")
        answer = col("answer")
    else:
        text = sanitize_text()
        question = coalesce(
            *(regexp_substr(text, lit(pattern)) for pattern in QUESTION_PATTERNS), text
        )
        answer = substr(text, F.length(question) + 1)
    tokenize = partial(
        per_text, benchmark.sparkSession, _tokenize_to_lists, "array<string>"
    )
    tokens_df = benchmark.select(
        "item_id", tokenize(question).alias("asked"), tokenize(answer).alias("answered")
    )
    items_df = tokens_df.select(
        "item_id",
        concat("asked", "answered").alias("words"),
        size("asked").alias("n_asked"),
    )
    return items_df.where(size("words") > 0).distinct()


def _tokenize_normalized(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase alphanumeric tokens, folding ß to "ss" so that uppercased copies match."""
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return split_words(pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN ]+", " "))


def _tokenize_to_lists(texts: pa.Array) -> pa.Array:
    words, counts = _tokenize_normalized(texts)
    return pa.ListArray.from_arrays(counts_to_offsets(counts), words)
