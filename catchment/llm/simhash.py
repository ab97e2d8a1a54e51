"""Near-duplicate detection using SimHash and pivot distance tables.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on
their Hamming distance. Each fingerprint's distances to many pivots are precomputed, pairs are pruned by the largest
such bound, and only the remaining candidates are compared. See Charikar (2002) for SimHash, and Chávez et al.,
"Searching in metric spaces" (2001), for pivot tables.

Only distinct fingerprints are searched, and no global table is built. Fingerprints that differ in d bits must match
on at least one of any d + 1 disjoint bit blocks, so they are bucketed by block, and oversized buckets are split
recursively on their remaining bits. This bounds the size of each table without missing any matching pair.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from catchment.llm.batches import (
    counts_to_offsets,
    per_text,
    concat_ranges,
    find_run_starts,
    distribute_library,
    join_words,
    split_words,
)
from catchment.llm.documents import pack_columns, unpack_columns
from catchment.operators.components import find_connected_components
from catchment.operators.joins import lookup
from catchment.sources.parquet import create_empty_df
from catchment.sources.scratch import Materializer, materialize, workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 1_024
SHINGLE_SEED = 42
PIVOTS = np.array([xxh64_intdigest(b"pivot", seed) for seed in range(32)], np.uint64)

# Small buckets are searched together in bundles of roughly this many fingerprints.
_BUNDLE_SIZE = 2_048


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its near-duplicate group.

    Groups are the connected components of texts whose fingerprints differ in at most ``max_distance`` bits. Null,
    empty and blank texts have fingerprint 0 and are grouped like any other. Duplicate rows are preserved. Rows with
    a null id are still grouped, and ``component_id`` is null only if every id in the group is null.
    """
    fingerprints_df = docs.select(
        "doc_id", fingerprint(docs.sparkSession, shingle_words).alias("fingerprint")
    )
    return _with_group_min_key(
        materialize(fingerprints_df), "doc_id", max_distance
    ).withColumnRenamed("first", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, unchanged: the one with the smallest id, with null ids last.

    Ties on id are broken by the hash of the text. The texts are shuffled once.
    """
    row_key = concat_ws(" ", "doc_id", xxhash64("text"))
    sort_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", row_key.alias("identity")
    )
    fingerprints_df = docs.select(
        sort_key.alias("rank"),
        fingerprint(docs.sparkSession, shingle_words).alias("fingerprint"),
    )
    canonical_keys_df = (
        _with_group_min_key(materialize(fingerprints_df), "rank", max_distance)
        .select("first.identity")
        .distinct()
    )
    return unpack_columns(
        pack_columns(docs, identity=row_key)
        .dropDuplicates(["identity"])
        .join(canonical_keys_df, "identity")
    )


def fingerprint(spark: SparkSession, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the text. A bit is set if it is set in the XXH64 of more than half the shingles.

    ASCII letters are lowercased first, and repeated shingles count once per occurrence. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    return per_text(
        spark,
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)),
        "long",
    )


def build_similarity_edges(
    fingerprints_df: DataFrame,
    materializer: Materializer,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints, with the same connected components as all close pairs."""
    if max_bucket_size < 2**max_distance:
        raise ValueError("a cell must have room for 2 ** max_distance fingerprints")
    distribute_library(fingerprints_df.sparkSession)
    buckets_df = _build_bounded_buckets(
        fingerprints_df, materializer, max_distance, max_bucket_size
    )
    bundle_id = pmod("cell", lit(buckets_df.count() // _BUNDLE_SIZE + 1))

    def build_edges(bundle: pa.Table) -> pa.Table:
        values = bundle["fingerprint"].to_numpy()
        roots = _find_component_roots(
            len(values),
            *find_close_pairs(
                bundle["cell"].to_numpy(), values.view(np.uint64), max_distance
            ),
        )
        return pa.table({"a": values, "b": values[roots]}).filter(
            values != values[roots]
        )

    return (
        buckets_df.withColumn("bundle", bundle_id)
        .groupBy("bundle")
        .applyInArrow(build_edges, "a long, b long")
    )


def find_close_pairs(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of all fingerprints that share a bucket and differ in at most ``max_distance`` bits.

    The distance table is sorted, so rows with equal distances to the pivots seen so far form a contiguous range.
    Each new pivot splits the ranges and prunes whole range pairs whose distances differ by more than ``max_distance``.
    """
    distance_table = np.bitwise_count(PIVOTS[:, None] ^ fingerprints).astype(np.int8)
    order = np.lexsort((*distance_table[::-1], bucket_ids))
    starts = find_run_starts(bucket_ids[order])
    left = right = np.arange(len(starts))
    for distances in distance_table[:, order]:
        refined_starts = np.union1d(starts, find_run_starts(distances))
        if len(refined_starts) > len(starts):
            left, right = _expand_range_pairs(
                np.searchsorted(refined_starts, starts),
                len(refined_starts),
                left,
                right,
            )
        starts, range_distances = refined_starts, distances[refined_starts]
        is_candidate = (
            np.abs(range_distances[left] - range_distances[right]) <= max_distance
        )
        left, right = left[is_candidate], right[is_candidate]
    left, right = (
        order[side]
        for side in _expand_range_pairs(starts, len(fingerprints), left, right)
    )
    is_close = (left != right) & (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return left[is_close], right[is_close]


def _expand_range_pairs(
    starts: np.ndarray, total: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand pairs of ranges into pairs of their elements, returning each unordered pair once."""
    sizes = np.diff(starts, append=total)
    left, right = concat_ranges(starts[left], sizes[left]), np.repeat(
        right, sizes[left]
    )
    left = np.repeat(left, sizes[right])
    right = concat_ranges(starts[right], sizes[right])
    return left[left <= right], right[left <= right]


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's component root via union-find, so a bucket emits fewer edges than it has fingerprints."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_bounded_buckets(
    fingerprints_df: DataFrame,
    materializer: Materializer,
    max_distance: int,
    max_bucket_size: int,
) -> DataFrame:
    """Assign fingerprints to buckets (``cell``) of 2 to ``max_bucket_size`` rows, so every close pair shares a bucket."""
    buckets_df = create_empty_df(
        fingerprints_df.sparkSession, "cell long, fingerprint long"
    )
    oversized_df, masks = fingerprints_df.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    ), [0]
    while masks:
        mask_extensions = lit(
            [_extend_mask(mask, max_distance + 1) for mask in masks]
        ).cast("array<array<long>>")
        extended_masks = map_from_arrays(
            lit(masks).cast("array<long>"), mask_extensions
        )[col("mask")]
        assigned_df = oversized_df.select(
            "fingerprint", explode(extended_masks).alias("mask")
        )
        assigned_df = assigned_df.withColumn(
            "cell", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        counted_df = materializer(
            lookup(
                assigned_df,
                assigned_df.groupBy("cell").count().filter(col("count") > 1),
                "cell",
            )
        )
        buckets_df = buckets_df.union(
            counted_df.filter(col("count") <= max_bucket_size).select(
                "cell", "fingerprint"
            )
        )
        oversized_df = counted_df.filter(col("count") > max_bucket_size)
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
    return buckets_df


def _extend_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of a signed 64-bit mask into ``n_blocks`` blocks and return the mask extended by each."""
    unset_bits = [
        bit for bit in [*(1 << i for i in range(63)), -(1 << 63)] if not mask & bit
    ]
    return [mask + sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _with_group_min_key(
    fingerprints_df: DataFrame, key: str, max_distance: int
) -> DataFrame:
    """Add ``first``, the minimum ``key`` in each row's near-duplicate group, as determined by ``fingerprint``."""
    with workspace(fingerprints_df.sparkSession) as materializer:
        distinct_df = materializer(
            fingerprints_df.groupBy("fingerprint").agg(F.min(key).alias("first"))
        )
        components_df = find_connected_components(
            build_similarity_edges(distinct_df, materializer, max_distance)
        ).withColumnRenamed("node", "fingerprint")
        min_keys_df = (
            distinct_df.join(components_df, "fingerprint")
            .groupBy("component")
            .agg(F.min("first").alias("linked"))
        )
        linked_df = lookup(components_df, min_keys_df, "component").drop("component")
        labels_df = distinct_df.join(linked_df, "fingerprint", "left")
        labels_df = materialize(
            labels_df.select("fingerprint", coalesce("linked", "first").alias("first"))
        )
    return lookup(fingerprints_df, labels_df, "fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, counts = split_words(texts)
    buffer, word_starts = join_words(words)
    buffer, widths = buffer.lower(), np.minimum(counts, shingle_words)
    n_shingles = np.where(counts > 0, counts - widths + 1, 0)
    shingle_starts = concat_ranges(counts_to_offsets(counts)[:-1], n_shingles)
    spans = zip(
        word_starts[shingle_starts].tolist(),
        word_starts[shingle_starts + np.repeat(widths, n_shingles)].tolist(),
        strict=True,
    )
    hashes = np.array(
        [
            xxh64_intdigest(buffer[start : stop - 1], SHINGLE_SEED)
            for start, stop in spans
        ],
        np.uint64,
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    bit_counts = np.array(
        [
            bits[start:stop].sum(axis=0, dtype=np.uint32)
            for start, stop in pairwise(counts_to_offsets(n_shingles))
        ]
    )
    return np.packbits(bit_counts.reshape(-1, 64) > n_shingles[:, None] // 2).view(
        np.int64
    )
