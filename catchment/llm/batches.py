"""Helpers for processing text inside a Spark task, in size-bounded batches of Arrow and NumPy arrays."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

from catchment.llm.documents import sanitize_text
from catchment.sources.scratch import create_scratch_folder

# Bounds task memory: a batch holds about this many bytes of text, or one document if that is larger.
TARGET_BATCH_BYTES = 1 << 19

_ARCHIVE_NAME = "catchment-library.zip"
_DISTRIBUTION_LOCK = threading.Lock()
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    with _DISTRIBUTION_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        archive_path = create_scratch_folder(spark) / _ARCHIVE_NAME
        archive_path.write(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.qualified())


def per_text(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    result: DataType | str,
    text: Column | str = "text",
) -> Column:
    """Apply ``compute`` to batches of texts in an Arrow UDF, returning one value of type ``result`` per document."""
    distribute_library(spark)

    @arrow_udf(result)
    def compute_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[batch_slice]) for batch_slice in get_batch_slices(texts)]
        )

    # Mark the UDF nondeterministic, or Spark would push down filters on its result and evaluate it twice.
    return compute_in_batches.asNondeterministic()(sanitize_text(text))


def get_batch_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive row slices that each hold about ``TARGET_BATCH_BYTES`` of text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // TARGET_BATCH_BYTES)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``TARGET_BATCH_BYTES`` in its ``text`` column."""
    return (
        batch[batch_slice]
        for batch in batches
        for batch_slice in get_batch_slices(batch["text"])
    )


def chunk_texts(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Yield size-bounded batches of (text indices, chunks), splitting long texts at word boundaries."""
    text_indices, chunks, batch_size = [], [], 0
    for text_index, text in enumerate(texts):
        start = 0
        while start < len(text):
            stop = text.find(" ", start + TARGET_BATCH_BYTES) + 1 or len(text)
            text_indices.append(text_index)
            chunks.append(text[start:stop])
            batch_size = batch_size + stop - start
            start = stop
            if batch_size >= 2 * TARGET_BATCH_BYTES:
                yield np.array(text_indices), chunks
                text_indices, chunks, batch_size = [], [], 0
    if chunks:
        yield np.array(text_indices), chunks


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and the word count of each text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return tokens.flatten().filter(is_word), np.bincount(
        text_indices, minlength=len(texts)
    )


def join_words(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the space-joined words and their byte offsets: ``words[i:j]`` spans ``[offsets[i]:offsets[j] - 1]``."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(" ", words.type)
    )
    return joined[0].as_buffer().to_pybytes(), counts_to_offsets(
        pc.binary_length(words).to_numpy() + 1
    )


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.array([xxh64_intdigest(word, seed) for word in vocabulary], np.uint64)[
        encoded.indices.to_numpy()
    ]


def hash_ngrams(tokens: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams for each n from 1 to ``max_n``. The high bits are the best mixed."""
    hashes = np.ones(len(tokens) + 1, np.uint64)
    for offset in range(max_n):
        hashes = (
            (hashes ^ (hashes >> np.uint64(29)))[:-1] + tokens[offset:]
        ) * _HASH_MULTIPLIER
        yield hashes


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand the sizes of consecutive groups into the group index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the equal-length arrays changes value, including index 0."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, a plain sort is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[find_run_starts(values)]
