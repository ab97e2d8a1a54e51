"""Jobs that run each operator on the full ``documents`` table of a data directory with production settings."""

import logging
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from catchment.llm.curriculum import Curriculum, Schedule, Source, plan_curriculum
from catchment.llm.decontamination import with_leaks
from catchment.llm.documents import WHITESPACE_PATTERN, read_corpus_table, word_count
from catchment.llm.linear_models import TextModel
from catchment.llm.pseudonyms import pseudonymize
from catchment.llm.quality_model import fit_quality_model, with_quality_scores
from catchment.llm.quality_rules import with_rule_verdicts
from catchment.llm.sharding import with_shards, with_slots
from catchment.llm.simhash import find_near_duplicate_groups
from catchment.llm.substrings import remove_repeats
from catchment.llm.token_counts import with_token_counts
from catchment.llm.toxicity import fit_toxicity_model, with_toxicity_scores
from catchment.sources.scratch import materialize

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048
BASE_RULES = ["length", "repeated_words"]

# Schedules are assigned to sources round-robin. Their mean weights are 5, 2 and 1: high-weight sources dominate
# early in training, and low-weight sources are phased in.
SCHEDULES = ((7, 5, 3), (2, 2, 2), (0.25, 1, 1.75))

KEY_SETTING = "spark.catchment.pseudonym.secret"
TRIAL_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def _assign_schedules_round_robin(sources: list[Source]) -> dict[Source, Schedule]:
    return dict(zip(sources, cycle(SCHEDULES)))


CURRICULUM = Curriculum(_assign_schedules_round_robin, budget=1.5, max_epochs=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report metrics for the item with the highest overlap."""
    leaks_df = with_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("leaks")
    top_leak = get("leaks", 0)
    metric_cols = [
        top_leak[name].alias(name)
        for name in ("item_id", "bm25_share", "question_overlap", "answer_overlap")
    ]
    return leaks_df.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        *metric_cols,
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Compute each document's shard, slot and checksum, plus its shard after resharding to ``n_shards + 1``."""
    content = coalesce("text", lit("")).cast("binary")
    size = (length(content) + RECORD_OVERHEAD_BYTES).cast("long")
    records_df = _read_documents(spark, data_dir).select(
        "doc_id", size.alias("size"), crc32(content).alias("text_crc32")
    )
    sharded_df = with_slots(with_shards(records_df, n_shards), records_df.columns)
    resharded_df = with_shards(sharded_df, n_shards + 1, name="grown_shard")
    return resharded_df.select(
        *records_df.columns, lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = TOKENIZER_FILE,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context window."""
    counts_df = with_token_counts(_read_documents(spark, data_dir), tokenizer_file)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents by first training position, with the number of words each contributes to the mix."""
    stat_cols = word_count().alias("size"), xxhash64("text").alias("text_hash")
    stats_df = materialize(
        _read_documents(spark, data_dir).select("doc_id", "source", *stat_cols)
    )
    plan_df = plan_curriculum(stats_df, CURRICULUM, col("size"), col("text_hash"))
    sampled_words = (col("size") * F.size("positions")).alias("taken")
    first_pos = get("positions", 0).alias("position")
    mix_df = plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, first_pos, "positions"
    )
    return mix_df.orderBy(asc_nulls_last("position"), "doc_id")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and return a SHA-256 digest of the remaining words."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), WHITESPACE_PATTERN, " ")
    )
    deduped_df = remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = _read_documents(spark, data_dir)
    is_holdout = _is_in_fold(1, of=3)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _select_predictions(
        with_quality_scores(docs, model), col("quality_score"), is_holdout
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms, using the key in spark.catchment.pseudonym.secret."""
    key = spark.conf.get(KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_SETTING)
    pseudonymized_df = pseudonymize(
        _read_documents(spark, data_dir).select("doc_id", "text"), key
    )
    return pseudonymized_df.select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_replaced"),
        "pii_kinds",
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and the quality rules it fails."""
    base_failed = arrays_overlap("failed_rules", lit(BASE_RULES)).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rule_results_df = with_rule_verdicts(_read_documents(spark, data_dir))
    return rule_results_df.select(
        "doc_id", *count_cols, base_failed, "kept", "failed_rules"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = _read_documents(spark, data_dir)
    scored_df = with_toxicity_scores(
        docs, train_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return _select_predictions(scored_df, col("toxicity_score"), _is_toxicity_holdout())


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> TextModel:
    """Train the model used by ``toxicity_scores``, so that corpus filtering and evaluation use the same model."""
    return fit_toxicity_model(docs, labels.filter(~_is_toxicity_holdout()))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(0, of=5)


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _select_predictions(
    scored_df: DataFrame, score: Column, is_holdout: Column
) -> DataFrame:
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score"), predicted
    )
