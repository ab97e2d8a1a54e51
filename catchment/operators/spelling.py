"""Exact similarity self-join for strings within an edit distance of two.

Strings are compared within blocks, such as a zip code. Small blocks use a direct pairwise comparison.
Large blocks use a symmetric deletion index, so that the cost scales with the number of near matches
rather than quadratically with block size.

The index relies on this property: if two strings are at most two edits apart, then for *every* range of
positions, their segments in that range can be made equal by deleting at most two characters from each. Any
single segment is therefore a filter with no false negatives, and each string probes with its rarest segment
to avoid matching on boilerplate. The edit distance itself is always computed on the full strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    xxhash64,
)

from catchment.operators.joins import anti_join, semi_join, repartition_across_cores
from catchment.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
MAX_SELF_JOIN_BLOCK_SIZE = 200

_SEGMENT_LENGTH = 16


def find_similar_texts(
    df: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    max_self_join_size: int = MAX_SELF_JOIN_BLOCK_SIZE,
) -> DataFrame:
    """Return one row per block and pair of similar strings, ``text_a`` < ``text_b``, with their ``edit_distance``."""
    texts = materialize(df.select(*block_keys, col(text_col).alias("text")).distinct())
    large_blocks = (
        texts.groupBy(*block_keys).count().filter(col("count") > max_self_join_size)
    )
    if large_blocks.isEmpty():
        candidates = _self_join_candidates(texts, block_keys)
    else:
        candidates = _self_join_candidates(
            anti_join(texts, large_blocks, block_keys), block_keys
        )
        candidates = candidates.unionByName(
            _indexed_candidates(semi_join(texts, large_blocks, block_keys), block_keys)
        )
    return candidates.select(
        *block_keys,
        least("text", "other").alias("text_a"),
        greatest("text", "other").alias("text_b"),
        levenshtein("text", "other", MAX_EDIT_DISTANCE).alias("edit_distance"),
    ).filter(col("edit_distance") > 0)


def _self_join_candidates(texts: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    return texts.join(
        texts.withColumnRenamed("text", "other"), list(block_keys)
    ).filter(_is_canonical_pair())


def _indexed_candidates(texts: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    segment_keys = [*block_keys, "start"]
    starts = sequence(lit(1), greatest(length("text"), lit(1)), lit(_SEGMENT_LENGTH))
    segments = texts.withColumn("start", explode(starts))
    segments = materialize(
        segments.withColumn("piece", substring("text", col("start"), _SEGMENT_LENGTH))
    )
    frequencies = segments.groupBy(*segment_keys, "piece").count()
    probes = (
        segments.join(frequencies, [*segment_keys, "piece"])
        .groupBy(*block_keys, "text")
        .agg(F.min(struct("count", "start", "piece")).alias("rarest"))
        .select(*block_keys, "text", "rarest.start", "rarest.piece")
    )
    # Force a sort-merge join: Spark underestimates the fan-out of the deletion variants and must not broadcast them.
    index = (
        _generate_deletion_variants(segments, segment_keys)
        .withColumnRenamed("piece", "other_piece")
        .hint("merge")
    )
    segment_matches = materialize(
        _generate_deletion_variants(probes, segment_keys)
        .join(index, ["shortened", *segment_keys])
        .drop("shortened")
        .distinct()
    )
    other_segments = segments.withColumnsRenamed(
        {"text": "other", "piece": "other_piece"}
    )
    candidates = probes.join(segment_matches, [*segment_keys, "piece"]).join(
        other_segments, [*segment_keys, "other_piece"]
    )
    return candidates.filter(_is_canonical_pair()).select(*block_keys, "text", "other")


def _generate_deletion_variants(
    segments: DataFrame, segment_keys: Sequence[str]
) -> DataFrame:
    """Return each distinct segment with the hash of every variant formed by deleting up to two characters."""
    distinct_segments = repartition_across_cores(
        segments.select(*segment_keys, "piece").distinct(), *segment_keys, "piece"
    )
    segment = col("piece")
    first_pos = col("first")
    second_pos = col("second")
    past_end = length(segment) + 1
    return (
        distinct_segments.withColumn("first", explode(sequence(lit(1), past_end)))
        .withColumn(
            "second", explode(sequence(least(first_pos + 1, past_end), past_end))
        )
        .select(
            *segment_keys,
            "piece",
            xxhash64(_delete_char(_delete_char(segment, second_pos), first_pos)).alias(
                "shortened"
            ),
        )
    )


def _delete_char(text: Column, position: Column) -> Column:
    return overlay(text, lit(""), position, 1)


def _is_canonical_pair() -> Column:
    """Match each pair only once, shorter string first, and only if the lengths are within the edit distance."""
    length_diff = length("other") - length("text")
    return length_diff.between(1, MAX_EDIT_DISTANCE) | (
        (length_diff == 0) & (col("text") < col("other"))
    )
