"""Tests that every operator handles empty tables, nulls, duplicate rows, invalid UTF-8 and conflicting column names."""

import pytest
from pyspark.sql.functions import lit

from catchment.llm.curriculum import plan_curriculum
from catchment.llm.decontamination import with_leaks
from catchment.llm.jobs import CURRICULUM, TOKENIZER_FILE
from catchment.llm.pseudonyms import pseudonymize
from catchment.llm.quality_model import fit_quality_model, with_quality_scores
from catchment.llm.quality_rules import with_rule_verdicts
from catchment.llm.sharding import with_shards, with_slots
from catchment.llm.simhash import drop_near_duplicates
from catchment.llm.substrings import remove_repeats
from catchment.llm.token_counts import with_token_counts
from catchment.llm.toxicity import fit_toxicity_model, with_toxicity_scores
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, create_edge_case_documents


def create_labels(docs_df):
    return docs_df.selectExpr("doc_id", "doc_id % 2 AS quality", "doc_id % 2 AS toxic")


# Each operator is keyed by one of its output columns.
OPERATORS = {
    "leaks": lambda df: with_leaks(df, df.selectExpr("doc_id AS item_id", "text")),
    "slot": lambda df: with_slots(with_shards(df, 4), ["doc_id"]),
    "n_tokens": lambda df: with_token_counts(df, TOKENIZER_FILE),
    "positions": lambda df: plan_curriculum(df, CURRICULUM),
    "n_removed": remove_repeats,
    "quality_score": lambda df: with_quality_scores(
        df, fit_quality_model(df, create_labels(df))
    ),
    "pii_kinds": lambda df: pseudonymize(df, "a made-up key"),
    "kept": with_rule_verdicts,
    "toxicity_score": lambda df: with_toxicity_scores(
        df, fit_toxicity_model(df, create_labels(df))
    ),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_populates_output_and_preserves_other_columns(spark, result):
    docs_df = create_edge_case_documents(spark).withColumn(result.upper(), lit("stale"))
    output_df = OPERATORS[result](docs_df)
    rows = output_df.collect()
    assert len(rows) == docs_df.count()
    assert [name for name in output_df.columns if name.lower() == result] == [result]
    assert all(row[result] not in (None, "stale") for row in rows)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def test_drop_near_duplicates_handles_edge_case_rows(spark):
    rows = drop_near_duplicates(create_edge_case_documents(spark)).collect()
    assert sorted(row.doc_id for row in rows) == [0, 3, 4, 5, 6, 99]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


@pytest.mark.parametrize(
    "operator",
    [*OPERATORS.values(), drop_near_duplicates],
    ids=[*OPERATORS, "near_duplicates"],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert (
        operator(create_edge_case_documents(spark).filter("doc_id < 0")).collect() == []
    )
