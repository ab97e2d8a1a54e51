"""Tests that the corpus pipeline drops only the injected bad documents and preserves training order in each shard."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from catchment.llm.curriculum import mix_by_curriculum
from catchment.llm.documents import SCHEMAS, read_corpus_table
from catchment.llm.jobs import CURRICULUM
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_edge_case_documents,
    generate_random_text,
)
from tests.support import create_arrow_table, to_multiset, get_file_mtimes


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_drops_injected_documents_and_preserves_training_order(
    spark, dice, tmp_path, many_slices
):
    benchmark_item = generate_random_text(dice, 30)
    clean = [generate_random_text(dice, 100) for _ in range(299)] + [
        generate_random_text(dice, 9_000)
    ]
    # Nonsense words stand in for real toxic terms.
    toxic = [f"{generate_random_text(dice, 100)} snorgle grubnose" for _ in range(60)]
    texts = [
        *clean,
        *toxic,
        clean[0],
        clean[1].upper(),
        f"{clean[-1]} more",
        f"{generate_random_text(dice, 100)} {benchmark_item}",
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", f"source{doc_id % 3}", len(text))
            for doc_id, text in enumerate(texts)
        ],
        labels=[
            (doc_id, 1, int(texts[doc_id] in toxic))
            for doc_id in range(0, len(texts), 2)
        ],
        benchmark=[(1, benchmark_item)],
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()

    clean_df = read_corpus_table(spark, data_dir, "documents").filter(
        f"doc_id < {len(clean)}"
    )
    training_order = [
        row.doc_id for row in mix_by_curriculum(clean_df, CURRICULUM).collect()
    ]
    assert Counter(row.doc_id for row in rows) == Counter(training_order)
    assert all(row.text == texts[row.doc_id] for row in rows)
    for shard in range(40):
        doc_id_by_slot = {row.slot: row.doc_id for row in rows if row.shard == shard}
        assert [doc_id_by_slot[slot] for slot in range(len(doc_id_by_slot))] == [
            doc_id for doc_id in training_order if doc_id in doc_id_by_slot.values()
        ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, sample_dir, name, stage
):
    docs_df = create_edge_case_documents(spark)
    output_df = stage(spark, docs_df, sample_dir)
    rows = output_df.collect()
    assert output_df.columns == docs_df.columns + (
        ["shard", "slot"] if name == "sharding" else []
    )
    assert rows and all(
        row[column] == column for row in rows for column in CONFLICTING_COLUMN_NAMES
    )
    assert len(rows) == docs_df.count() or name in ("near_duplicates", "mixing")


def test_empty_tables_produce_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample_dir, folder, monkeypatch
):
    def raise_cluster_error(*_):
        raise OSError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cluster lost"):
        patch.setattr(corpus_pipeline, "mix_by_curriculum", raise_cluster_error)
        corpus_pipeline.run(spark, sample_dir, str(folder))
    mtimes_before_resume = get_file_mtimes(folder)
    assert to_multiset(
        corpus_pipeline.run(spark, sample_dir, str(folder))
    ) == to_multiset(corpus_pipeline.run(spark, sample_dir))
    assert (
        mtimes_before_resume
        and mtimes_before_resume.items() <= get_file_mtimes(folder).items()
    )
    assert len((folder / "sharding").children("shard=")) == 40
