"""Corpus table schemas, word patterns, and helpers for passing input columns through an operator."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    transform,
)

from catchment.sources.parquet import read_table
from catchment.sources.tables import Tables

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Words are separated by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

ROW_COL = "row"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from a data directory."""
    return read_table(Tables(spark, data_dir).path(name), SCHEMAS[name])


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return transform(array(value), lambda x: func(x))[0]


def pack_columns(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack the input columns into the ``ROW_COL`` struct to avoid name collisions with intermediate columns."""
    return docs.select(
        struct("*").alias(ROW_COL),
        *(column.alias(name) for name, column in extra_cols.items())
    )


def unpack_columns(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append ``result_cols``, which replace input columns of the same name."""
    passthrough_cols = [
        name
        for name in packed_df.schema[ROW_COL].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *(col(ROW_COL)[name].alias(name) for name in passthrough_cols), *result_cols
    )
