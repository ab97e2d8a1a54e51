"""Tests that curriculum mixing meets its per-source targets and follows the schedules throughout the sequence."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from catchment.llm.curriculum import (
    Curriculum,
    mix_by_curriculum,
    plan_curriculum,
    allocate_budget,
)
from catchment.session import settings
from tests.support import to_multiset, create_df

CROSSFADE_CURRICULUM = Curriculum(
    lambda _: {"early": (1, 0), "late": (0, 0.5, 1), None: [0.5]},
    budget=1,
    max_epochs=2,
)


def create_corpus(spark, **sizes):
    rows = [
        ("word " * size, None if source == "unnamed" else source)
        for source in sizes
        for size in sizes[source]
    ]
    return create_df(
        spark,
        "doc_id bigint, text string, source string",
        [(n, *row) for n, row in enumerate(rows)],
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap():
    weights = np.array([5.0, 2, 1, 0])
    assert allocate_budget(160, weights, np.array([10.0, 60, 1_000, 50])).tolist() == [
        10,
        60,
        90,
        0,
    ]
    assert allocate_budget(900, weights, np.array([10.0, 60, 0, 50])).tolist() == [
        10,
        60,
        0,
        0,
    ]


def test_sequence_follows_schedules(spark, many_slices):
    rows = mix_by_curriculum(
        create_corpus(spark, early=[4] * 400, late=[4] * 400, unnamed=[4] * 400),
        CROSSFADE_CURRICULUM,
    ).collect()
    assert [row.position for row in rows] == pytest.approx(
        [4 * index + 2 for index in range(1_200)], abs=6
    )
    for quarter, expected_early in enumerate([175, 125, 75, 25]):
        source_counts = Counter(
            row.source for row in rows[300 * quarter : 300 * (quarter + 1)]
        )
        assert source_counts == pytest.approx(
            {"early": expected_early, "late": 200 - expected_early, None: 100}, abs=2
        )


def test_pauses_source_at_zero_weight_and_excludes_unscheduled_source(spark):
    curriculum = Curriculum(
        lambda _: {"steady": [1], "paused": (4, 0, 0, 0, 4)}, budget=2 / 3
    )
    rows = mix_by_curriculum(
        create_corpus(spark, steady=[1] * 100, paused=[1] * 100, other=[1] * 100),
        curriculum,
    ).collect()
    assert Counter(row.source for row in rows) == {"steady": 100, "paused": 100}
    assert {row.source for row in rows[75:125]} == {"steady"}


def test_meets_targets_with_whole_documents_regardless_of_partitioning(spark, dice):
    docs = create_corpus(
        spark,
        early=[dice.randrange(50) for _ in range(900)],
        late=[10] * 20,
        unnamed=[0, 30] * 250,
    )
    planned = plan_curriculum(docs, CROSSFADE_CURRICULUM).collect()
    for source, expected_epochs in {"early": {0, 1}, "late": {2}, None: {1, 2}}.items():
        rows = [row for row in planned if row.source == source]
        assert sum(row.size * len(row.positions) for row in rows) == pytest.approx(
            rows[0].target, abs=25
        )
        assert {len(row.positions) for row in rows if row.size} == expected_epochs
    assert not any(row.positions for row in planned if row.size == 0)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(
            plan_curriculum(docs.repartition(7), CROSSFADE_CURRICULUM).collect()
        ) == sorted(planned)
    assert sorted(
        plan_curriculum(docs, replace(CROSSFADE_CURRICULUM, seed=1)).collect()
    ) != sorted(planned)


def test_duplicate_rows_get_consecutive_positions_with_custom_size_column(spark):
    docs = create_df(
        spark,
        "doc_id bigint, text string, source string, n int",
        [(None, None, None, n) for n in [10] * 4],
    )
    docs = docs.union(docs.limit(1).withColumn("n", lit(None)))
    mixed = mix_by_curriculum(
        docs, replace(CROSSFADE_CURRICULUM, budget=1.5), size=col("n")
    )
    assert to_multiset(mixed.select("epoch", F.round("position"))) == to_multiset(
        [(0, 5), (0, 15), (0, 25), (0, 35), (1, 45), (1, 55)]
    )
