"""Tests for the LLM jobs on sample data, checked against pure-Python references or held-out labels."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from catchment.cli import main
from catchment.llm import duckdb_sql, jobs
from tests.llm.corpus import (
    base_counts,
    collect_by_doc_id,
    find_hamming_components,
    brute_force_dedup_words,
    luhn_remainder,
    simhash,
    split_words,
)


@pytest.fixture(scope="module")
def sample(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )


def test_benchmark_leaks_flags_documents_containing_an_item(spark, sample_dir, sample):
    items = [
        item.casefold()
        for item in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = [
        any(item in text for item in items)
        for text in map(str.casefold, sample["text"])
    ]
    assert (
        collect_by_doc_id(jobs.benchmark_leaks(spark, sample_dir), "contaminated")
        == expected
    )
    assert any(expected)


def test_shard_manifest_reports_sizes_checksums_and_slots(spark, sample_dir, sample):
    rows = sorted(jobs.shard_manifest(spark, sample_dir).collect())
    shard_counts = Counter()
    for row, content in zip(rows, map(str.encode, sample["text"]), strict=True):
        assert (row.size, row.text_crc32, row.slot) == (
            len(content) + 16,
            zlib.crc32(content),
            shard_counts[row.shard],
        )
        assert row.grown_shard in (row.shard, 40)
        shard_counts[row.shard] += 1
    assert sorted(shard_counts) == list(range(40))


def test_token_counts_match_reference_tokenizer(spark, sample_dir, sample, tokenizer):
    counts = map(len, tokenizer.encode_batch(sample["text"], add_special_tokens=False))
    expected = [
        (len(text.encode()), n, n > 2_048)
        for text, n in zip(sample["text"], counts, strict=True)
    ]
    assert [
        row[1:]
        for row in sorted(jobs.document_token_counts(spark, sample_dir).collect())
    ] == expected


def test_curriculum_mix_upsamples_corpus_by_50_percent(spark, sample_dir, sample):
    rows = sorted(jobs.curriculum_mix(spark, sample_dir).collect())
    assert [row.size for row in rows] == [
        len(split_words(text)) for text in sample["text"]
    ]
    targets, targets_per_weight = [], []
    for i, source in enumerate(sorted(set(sample["source"]))):
        source_rows = [
            row
            for row, name in zip(rows, sample["source"], strict=True)
            if name == source
        ]
        assert (
            source_rows[0].target
            <= 2 * source_rows[0].source_size
            == 2 * sum(row.size for row in source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        targets.append(source_rows[0].target)
        if source_rows[0].target < 2 * source_rows[0].source_size:
            targets_per_weight.append(source_rows[0].target / (5, 2, 1)[i % 3])
    assert sum(targets) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert max(targets_per_weight) == pytest.approx(min(targets_per_weight))


def test_repeated_passage_removal_matches_brute_force(spark, sample_dir, sample):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_words, kept_words in brute_force_dedup_words(
            list(zip(sample["doc_id"], sample["text"], strict=True))
        )
    ]
    assert (
        sorted(map(tuple, jobs.repeated_passage_removal(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("job", "label", "rare"),
    [(jobs.quality_scores, "quality", 0), (jobs.toxicity_scores, "toxic", 1)],
)
def test_classifier_recall_and_precision_on_held_out_documents(
    spark, large_sample_dir, job, label, rare
):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    rows = (
        job(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    confusion_matrix = Counter(
        (row[label] == rare, row.predicted == rare) for row in rows
    )
    assert confusion_matrix[True, True] > 0.85 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert confusion_matrix[True, True] > 0.95 * (
        confusion_matrix[True, True] + confusion_matrix[False, True]
    )


def test_pseudonymization_replaces_only_pii(spark, sample_dir, sample):
    pii_pattern = re.compile(
        r"\b\d{16}\b|[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d+(?:\.\d+){3}\b"
    )
    rows = sorted(jobs.pseudonymized_documents(spark, sample_dir).collect())
    for row, text in zip(rows, sample["text"], strict=True):
        assert pii_pattern.split(row.text) == pii_pattern.split(text)
        values = pii_pattern.findall(text)
        invalid_cards = [
            value for value in values if value.isdigit() and luhn_remainder(value)
        ]
        assert [value for value in values if value in row.text] == invalid_cards
        assert row.n_replaced == len(values) - len(invalid_cards)
    assert {kind for row in rows for kind in row.pii_kinds} == {
        "card",
        "email",
        "ip_address",
        "phone",
    }


def test_quality_rule_report_matches_reference_counts_and_labels(
    spark, sample_dir, sample
):
    rows = sorted(jobs.quality_rule_report(spark, sample_dir).collect())
    assert [row[1:6] for row in rows] == list(map(base_counts, sample["text"]))
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_simhash_groups_match_brute_force(spark, sample_dir, sample):
    fingerprints = list(map(simhash, sample["text"]))
    groups = find_hamming_components(fingerprints, 2)
    expected = [
        (
            f"{fingerprint:016x}",
            sample["doc_id"][min(map(fingerprints.index, groups[fingerprint]))],
        )
        for fingerprint in fingerprints
    ]
    assert [
        row[1:] for row in sorted(jobs.simhash_groups(spark, sample_dir).collect())
    ] == expected


@pytest.mark.parametrize(
    "job", [jobs.repeated_passage_removal, jobs.quality_rule_report]
)
def test_job_matches_duckdb_sql(spark, sample_dir, job):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = connection.sql(getattr(duckdb_sql, job.__name__.upper()))
    actual_df = job(spark, sample_dir)
    assert actual_df.columns == expected.columns
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())


def test_job_runs_from_cli(spark, sample_dir, folder):
    main(
        [
            "shard_manifest",
            "--data-dir",
            sample_dir,
            "--n-shards",
            "3",
            "--save",
            str(folder),
        ],
        packages=[jobs],
    )
    assert set(pq.read_table(str(folder))["shard"].to_pylist()) == {0, 1, 2}
