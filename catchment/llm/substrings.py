"""Substring deduplication with suffix automata: remove passages that also occur in an earlier document.

Earlier text is partitioned into reference shards, each with its own suffix automaton. Later text is matched against
the automata, whose matching statistics give the maximal repeated spans. Spans at least one window long are removed.

Matching all text against every automaton would be quadratic, so text is routed by anchor. A window's anchor is its
minimizer (the word n-gram with the smallest hash), so identical windows share an anchor. The earliest document
containing an anchor owns it, and other windows with that anchor are matched only against the owner's automaton.
Unmatched windows can still duplicate each other, so they are reprocessed with the whole window as the anchor until
none remain. Hashes are used only for routing: every removal is based on an exact word match.

The most heavily used automata are broadcast, up to a size limit, so their text is matched without a shuffle. Each
remaining automaton is sent only to the tasks that hold text routed to it.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    desc,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from catchment.llm.batches import (
    hash_ngrams,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_run_starts,
    distribute_library,
    split_batches,
    join_words,
    split_words,
    hash_words,
)
from catchment.llm.documents import ROW_COL, pack_columns, sanitize_text, unpack_columns
from catchment.llm.suffix_automaton import SuffixAutomaton
from catchment.operators.joins import lookup, repartition_across_cores
from catchment.sources.parquet import create_empty_df
from catchment.sources.scratch import Materializer, materialize, workspace

# A piece is a slice of a document from word offset ``start``; ``variant`` distinguishes texts that share an id.
_DOCUMENT_KEYS = ["doc_id", "variant"]
_SPAN_SCHEMA = "doc_id long, variant long, start long, stop long"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, text string, shard long, owned boolean"
_SPAN_BOUND_FIELDS = {"start": pa.int64(), "stop": pa.int64()}
_MATCH_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        **_SPAN_BOUND_FIELDS,
        "text": pa.string(),
    }
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct(_SPAN_BOUND_FIELDS)),
    }
)

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_MAX_BROADCAST_AUTOMATA = 256


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication. Repeated spans of at least ``window_words`` words are removed.

    The other settings only affect performance. A reference shard holds the text for about ``shard_anchors``
    anchors, and each task matches about ``task_words`` words against a non-broadcast automaton.
    """

    window_words: int = 13
    anchor_words: int = 7
    shard_anchors: int = 8_192
    task_words: int = 200_000
    max_broadcast_bytes: int = 32 << 20


def remove_repeats(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from ``text`` every word window that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the maximal spans as word offsets
    ``[start, stop)``. Windows are matched against the original input, and whitespace between retained words is
    preserved. Null, empty and short texts are unchanged. Repeats within one id are not removed, so duplicate rows
    get identical results. Rows with a null id are left unchanged and are never used as reference text.
    """
    packed_df = pack_columns(
        docs, doc_id=col("doc_id"), variant=xxhash64(sanitize_text())
    )
    packed_df = lookup(
        packed_df, find_repeated_spans(docs, search), _DOCUMENT_KEYS, "left"
    )

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    _remove_spans,
                    texts.cast(pa.binary()).to_pylist(),
                    spans.to_pylist(),
                )
            ),
            _REMOVAL_RESULT_TYPE,
        )

    deduped_df = packed_df.select(
        ROW_COL,
        remove_spans_udf(make_valid_utf8(col(ROW_COL)["text"]), "spans").alias("cut"),
    ).select(ROW_COL, "cut.*")
    return unpack_columns(deduped_df, *deduped_df.columns[1:])


def find_repeated_spans(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return the sorted ``spans`` that repeat earlier text, per ``doc_id`` and ``variant`` (the text hash)."""
    spark, text = docs.sparkSession, sanitize_text()
    distribute_library(spark)
    piece_columns = {
        "doc_id": col("doc_id").cast("long"),
        "variant": xxhash64(text),
        "start": lit(0),
        "text": text,
    }
    pieces_df = docs.select(
        *(column.alias(name) for name, column in piece_columns.items())
    ).dropna(subset="doc_id")
    spans_df = create_empty_df(spark, _SPAN_SCHEMA)
    with workspace(spark) as checkpoint:
        for iteration in count():
            anchor_words = (
                search.window_words
                if iteration
                else min(search.anchor_words, search.window_words)
            )
            selector = _AnchorSelector(
                search.window_words, anchor_words, seed=iteration
            )
            routes_df = _route_anchors_to_shards(
                pieces_df, selector, search, checkpoint
            )
            if routes_df is None:
                break
            routed_df = lookup(
                pieces_df.withColumn("piece", F.hash("text")),
                routes_df,
                ["doc_id", "piece"],
            )
            segments_df = checkpoint(
                routed_df.mapInArrow(selector.stretches, _SEGMENT_SCHEMA)
            )
            match_results_df = checkpoint(
                _match_all_segments(segments_df, search, checkpoint)
            )
            spans_df = spans_df.union(
                match_results_df.where(isnull("text")).drop("text")
            )
            pieces_df = match_results_df.dropna(subset="text").drop("stop")
        sorted_spans = sort_array(collect_set(struct("start", "stop")))
        return materialize(
            spans_df.groupBy(*_DOCUMENT_KEYS).agg(sorted_spans.alias("spans"))
        )


@dataclass(frozen=True)
class _AnchorSelector:
    """Selects the anchors for one iteration and splits text into segments routed by them."""

    window_words: int
    anchor_words: int
    seed: int

    def anchors(
        self, section_words: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per run of consecutive windows with the same anchor."""
        for batch in split_batches(batches):
            row_idx, first_window, _, anchors = self._runs(*split_words(batch["text"]))
            columns = {
                "anchor": anchors,
                "section": (first_window // section_words).astype(np.int32),
            }
            yield pa.record_batch(
                {name: batch[name].take(row_idx) for name in ("doc_id", "piece")}
                | columns
            )

    def stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit segments of consecutive windows routed to one shard; ``owned`` segments are its reference text."""
        for batch in split_batches(batches):
            words, word_counts = split_words(batch["text"])
            row_idx, first_window, last_window, anchors = self._runs(words, word_counts)
            routes = batch["routes"].flatten().sort(by="anchor")
            shared_anchors, owners, shards = (
                field.to_numpy() for field in routes.flatten()
            )
            route_idx = np.searchsorted(shared_anchors, anchors).clip(
                max=len(shared_anchors) - 1
            )
            row_idx, first_window, last_window, route_idx = (
                column[shared_anchors[route_idx] == anchors]
                for column in (row_idx, first_window, last_window, route_idx)
            )
            shard = shards[route_idx]
            is_owned = owners[route_idx] == batch["doc_id"].to_numpy()[row_idx]

            skipped_windows = (
                first_window - counts_to_offsets(last_window - first_window + 1)[:-1]
            )
            run_starts = find_run_starts(row_idx, shard, is_owned, skipped_windows)
            row_idx, start, stop = (
                row_idx[run_starts],
                first_window[run_starts],
                np.maximum.reduceat(last_window, run_starts) + self.window_words,
            )
            (joined_text, word_starts), row_offset, piece_start = (
                join_words(words),
                counts_to_offsets(word_counts)[row_idx],
                batch["start"].to_numpy()[row_idx],
            )
            bounds = zip(
                word_starts[row_offset + start].tolist(),
                word_starts[row_offset + stop].tolist(),
                strict=True,
            )
            text = pa.array(
                [joined_text[begin : end - 1] for begin, end in bounds], pa.string()
            )
            columns = {
                "start": piece_start + start,
                "stop": piece_start + stop,
                "text": text,
            }
            columns |= {"shard": shard[run_starts], "owned": is_owned[run_starts]}
            yield pa.record_batch(
                {name: batch[name].take(row_idx) for name in _DOCUMENT_KEYS} | columns
            )

    def _runs(self, words: pa.Array, word_counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row index, first window, last window and anchor of each run of windows sharing an anchor."""
        *_, ngram_hashes = hash_ngrams(hash_words(words, self.seed), self.anchor_words)
        n_windows = np.maximum(word_counts - self.window_words + 1, 0)
        row_offsets = counts_to_offsets(word_counts)
        row_idx = counts_to_group_ids(n_windows)
        window_starts = concat_ranges(row_offsets[:-1], n_windows)
        anchors = ngram_hashes[window_starts]
        for shift in range(1, self.window_words - self.anchor_words + 1):
            np.minimum(anchors, ngram_hashes[shift:][window_starts], out=anchors)
        run_starts = find_run_starts(row_idx, anchors)
        first_window = window_starts[run_starts] - row_offsets[row_idx[run_starts]]
        return (
            row_idx[run_starts],
            first_window,
            first_window + np.diff(run_starts, append=len(row_idx)) - 1,
            anchors[run_starts].view(np.int64),
        )


def _route_anchors_to_shards(
    pieces_df: DataFrame,
    selector: _AnchorSelector,
    search: SubstringDedupConfig,
    checkpoint: Materializer,
) -> DataFrame | None:
    """Return, per piece, the owner and shard of each anchor shared across documents, or None if none is shared."""
    # Split very long documents into sections so that they are distributed across several shards.
    extract_anchors = partial(selector.anchors, search.shard_anchors)
    texts_df = pieces_df.select("doc_id", F.hash("text").alias("piece"), "text")
    anchors_df = checkpoint(
        texts_df.mapInArrow(
            extract_anchors, "doc_id long, piece int, anchor long, section int"
        )
    )
    owners_df = anchors_df.groupBy("anchor").agg(
        F.min("doc_id").alias("owner"),
        F.max("doc_id").alias("last"),
        min_by("section", "doc_id").alias("section"),
    )
    shared_anchors_df = checkpoint(owners_df.where(col("owner") < col("last")))
    if not (n_shared := shared_anchors_df.count()):
        return None
    shard = pmod(
        xxhash64("owner", "section"), lit(n_shared // search.shard_anchors + 1)
    )
    routed_df = lookup(
        anchors_df.drop("section"),
        shared_anchors_df.select("anchor", "owner", shard.alias("shard")),
        "anchor",
    )
    routes = collect_set(struct("anchor", "owner", "shard")).alias("routes")
    return checkpoint(routed_df.groupBy("doc_id", "piece").agg(routes))


def _match_all_segments(
    segments_df: DataFrame, search: SubstringDedupConfig, checkpoint: Materializer
) -> DataFrame:
    """Build an automaton per shard from the ``owned`` segments and match the other segments against it."""
    reference_df = repartition_across_cores(
        segments_df.where("owned")
        .groupBy("shard")
        .agg(collect_set("text").alias("texts")),
        "shard",
    )
    automata_df = checkpoint(
        reference_df.mapInArrow(
            _build_automata, "shard long, bytes long, automaton binary"
        )
    )
    probe_df = segments_df.where(~col("owned")).drop("owned")
    word_counts_df = probe_df.groupBy("shard").agg(
        F.sum(col("stop") - col("start")).alias("words")
    )
    shard_stats_df = checkpoint(
        word_counts_df.join(automata_df.drop("automaton"), "shard")
    )

    hot_shards = (
        shard_stats_df.orderBy(desc("words"), "shard")
        .limit(_MAX_BROADCAST_AUTOMATA)
        .collect()
    )
    cumulative_bytes = accumulate(row.bytes for row in hot_shards)
    broadcast_shards = [
        row.shard
        for row, total_bytes in zip(hot_shards, cumulative_bytes, strict=True)
        if total_bytes <= search.max_broadcast_bytes
    ]
    is_broadcast = col("shard").isin(broadcast_shards)
    serialized_automata = dict(
        automata_df.where(is_broadcast).select("shard", "automaton").collect()
    )
    broadcast_automata = segments_df.sparkSession.sparkContext.broadcast(
        serialized_automata
    )

    def match_broadcast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, rows in groupby(batch.to_pylist(), itemgetter("shard")):
                yield _match_segments(
                    broadcast_automata.value[shard], list(rows), search.window_words
                )

    def match_cogrouped(segments: pa.Table, automaton: pa.Table) -> pa.Table:
        return pa.table(
            _match_segments(
                automaton["automaton"][0].as_py(),
                segments.to_pylist(),
                search.window_words,
            )
        )

    result_schema = from_arrow_schema(_MATCH_RESULT_SCHEMA)
    broadcast_results_df = (
        probe_df.where(is_broadcast)
        .sortWithinPartitions("shard")
        .mapInArrow(match_broadcast, result_schema)
    )
    task_counts_df = shard_stats_df.where(~is_broadcast).select(
        "shard", ceil(col("words") / search.task_words).alias("tasks")
    )
    salted_segments = lookup(probe_df.where(~is_broadcast), task_counts_df, "shard")
    salted_segments = salted_segments.withColumn(
        "task", pmod(xxhash64(*_DOCUMENT_KEYS, "start"), "tasks")
    ).groupBy("shard", "task")
    task_id = explode(sequence(lit(0), col("tasks") - 1)).alias("task")
    replicated_automata_df = lookup(automata_df, task_counts_df, "shard").select(
        col("shard").alias("shard"), task_id, "automaton"
    )
    return broadcast_results_df.union(
        salted_segments.cogroup(
            replicated_automata_df.groupBy("shard", "task")
        ).applyInArrow(match_cogrouped, result_schema)
    )


def _build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, texts in zip(
            batch["shard"].to_pylist(), batch["texts"], strict=True
        ):
            serialized_automaton = pickle.dumps(
                SuffixAutomaton(text.encode().split() for text in texts.as_py())
            )
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "bytes": [len(serialized_automaton)],
                    "automaton": [serialized_automaton],
                }
            )


def _match_segments(
    serialized_automaton: bytes, segments: list[dict], window_words: int
) -> pa.RecordBatch:
    """Return the maximal spans of matched windows (null ``text``) and of unmatched windows (with ``text``)."""
    automaton = pickle.loads(serialized_automaton)
    spans = []
    for segment in segments:
        words, start = segment["text"].encode().split(), 0
        match_lengths = automaton.matching_statistics(words)[window_words - 1 :]
        for is_matched, windows in groupby(
            length >= window_words for length in match_lengths
        ):
            stop = start + len(list(windows)) + window_words - 1
            text = None if is_matched else b" ".join(words[start:stop])
            spans.append(
                segment
                | {
                    "start": segment["start"] + start,
                    "stop": segment["start"] + stop,
                    "text": text,
                }
            )
            start = stop - window_words + 1
    return pa.RecordBatch.from_pylist(spans, _MATCH_RESULT_SCHEMA)


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> tuple:
    """Merge and remove the spans. Return (remaining text, original word count, removed word count, merged spans)."""
    if not spans:
        return text, len((text or b"").split()), 0, []
    merged_spans = []
    for span in spans:
        if merged_spans and span["start"] <= merged_spans[-1]["stop"]:
            merged_spans[-1]["stop"] = max(merged_spans[-1]["stop"], span["stop"])
        else:
            merged_spans.append(span)
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = [*np.flatnonzero(is_space[:-1] & ~is_space[1:]).tolist(), len(text)]
    bounds = [
        0,
        *(word_starts[word_idx] for span in merged_spans for word_idx in span.values()),
        len(text),
    ]
    remaining_text = b"".join(
        text[begin:end] for begin, end in list(pairwise(bounds))[::2]
    )
    return (
        remaining_text,
        len(word_starts) - 1,
        sum(span["stop"] - span["start"] for span in merged_spans),
        merged_spans,
    )
