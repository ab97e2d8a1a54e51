"""Pairwise overlap counts between groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    pmod,
    sort_array,
    xxhash64,
)

from catchment.operators.joins import lookup, repartition_across_cores

MAX_BUNDLE_GROUPS = 64


def count_shared_members(
    memberships: DataFrame,
    member_col: str,
    group_col: str,
    groups_per_bucket: int = MAX_BUNDLE_GROUPS,
) -> DataFrame:
    """Return one row per overlapping pair ``group_a`` < ``group_b``, with the common member count as ``shared``.

    ``memberships`` must be unique by member and group. To avoid generating pairs per member, members with
    the same groups are aggregated first and each combination is exploded once. If a member belongs to very
    many groups, they are hashed into buckets of about ``groups_per_bucket``, whose combinations are shuffled
    like any others, so that no single row or task holds all of that member's pairs.
    """
    group_counts = memberships.groupBy(member_col).count().filter(col("count") > 1)
    bucket = pmod(xxhash64(group_col), ceil(col("count") / groups_per_bucket))
    bucketed_groups = (
        lookup(memberships, group_counts, member_col)
        .groupBy(member_col, bucket)
        .agg(sort_array(collect_list(group_col)).alias("groups"))
    )
    combinations = (
        bucketed_groups.select(member_col, col("groups").alias("groups_a"))
        .join(
            bucketed_groups.select(member_col, col("groups").alias("groups_b")),
            member_col,
        )
        .groupBy("groups_a", "groups_b")
        .count()
    )
    return (
        repartition_across_cores(combinations, "groups_a", "groups_b")
        .select(explode("groups_a").alias("group_a"), "groups_b", "count")
        .select("group_a", explode("groups_b").alias("group_b"), "count")
        .filter(col("group_a") < col("group_b"))
        .groupBy("group_a", "group_b")
        .agg(F.sum("count").alias("shared"))
    )
