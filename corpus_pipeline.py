"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and the data folder that holds the labels and the benchmark. Its
result is written to Parquet before the next stage starts, so losing an executor only reruns that executor's tasks.
Rows with null or empty text pass the filters and are deduplicated to one row, which mixing drops because it
has no words. Null ids and sources are allowed, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from catchment.cli import main
from catchment.llm.curriculum import mix_by_curriculum
from catchment.llm.decontamination import drop_contaminated
from catchment.llm.documents import read_corpus_table, pack_columns, unpack_columns
from catchment.llm.jobs import CURRICULUM, N_SHARDS, train_toxicity_model
from catchment.llm.sharding import (
    storage_order_key,
    with_shards,
    with_slots,
    write_shards,
)
from catchment.llm.simhash import drop_near_duplicates
from catchment.llm.toxicity import drop_toxic
from catchment.sources.parquet import read_table, replace_table
from catchment.sources.scratch import resolve_output_folder


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop the documents it classifies as toxic."""
    model = train_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap with a benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents according to the curriculum, and return them in training order."""
    packed = pack_columns(
        docs, **{name: docs[name] for name in ("doc_id", "text", "source")}
    )
    return unpack_columns(mix_by_curriculum(packed, CURRICULUM))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``shard`` and ``slot``. Slots preserve the training order within each shard."""
    packed = pack_columns(docs, doc_id=docs["doc_id"], place=storage_order_key())
    return unpack_columns(
        with_slots(with_shards(packed, N_SHARDS), ["place"]), "shard", "slot"
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return the sharded training sequence.

    Each stage writes to its own folder under ``output_dir``, and the last folder holds the shards. Rerunning with
    the same ``output_dir`` resumes after the completed stages.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = resolve_output_folder(spark, output_dir)
    *upstream_stages, (last_name, last_stage) = STAGES
    for name, stage in upstream_stages:
        if not (folder / name).is_complete():
            replace_table(stage(spark, docs, sf_dir), folder / name)
        docs = read_table(folder / name, docs.schema)
    sharded = last_stage(spark, docs, sf_dir)
    write_shards(sharded, folder / last_name)
    return read_table(folder / last_name, sharded.schema).select(*sharded.columns)


if __name__ == "__main__":
    main(["run", *sys.argv[1:]], packages=[sys.modules[__name__]])
