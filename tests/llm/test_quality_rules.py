"""Tests that the compiled rules match pure-Python counts and each rule flags the low-quality text it targets."""

from catchment.llm.quality_rules import QualityRule, with_rule_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    base_counts,
    collect_by_doc_id,
    documents,
    generate_random_text,
)
from tests.support import get_physical_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_match_brute_force(spark, dice):
    fragments = ["a ", "b "] * 5 + ["a\n", "\n", "#😀", "\r\n"]
    texts = ["".join(dice.choices(fragments, k=length)) for length in range(200)]
    texts += [
        "x " * 8,
        "x " * 9,
        generate_random_text(dice, 60_000, vocabulary=4),
        "line\n \n \nline\nline ",
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        with_rule_verdicts(documents(spark, texts))
        .select("doc_id", *COUNT_COLUMNS)
        .collect()
    )
    assert [row[1:] for row in rows] == list(map(base_counts, texts))


def test_each_violation_is_reported_in_failed_rules(spark, dice):
    lines = [f"The {generate_random_text(dice, 4)}" for _ in range(10)]
    cases = {
        "\n".join(lines): [],
        lines[0]: ["length"],
        " ".join(lines * 2): ["repeated_words"],
        " ".join(lines).replace("w", "w" * 12): ["word_length"],
        " | ".join(lines): ["symbols"],
        generate_random_text(dice, 50): ["stop_words"],
        " ".join(lines).replace("w", "WWW"): ["capitals"],
        "\nmenu\nhome\n".join(lines): ["duplicate_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "...\n".join(lines): ["ellipsis_lines"],
    }
    result_df = with_rule_verdicts(documents(spark, cases))
    assert collect_by_doc_id(result_df, "failed_rules") == list(cases.values())
    assert collect_by_doc_id(result_df, "kept") == [
        not failed_rules for failed_rules in cases.values()
    ]


def test_bounds_are_inclusive_and_empty_rule_list_keeps_all_rows(spark):
    docs_df = documents(spark, [None, "a #", "a # #", "a b #"])
    rule = QualityRule("few_symbols", "n_symbols", per="n_words", at_most=0.5)
    assert collect_by_doc_id(with_rule_verdicts(docs_df, [rule]), "kept") == [
        True,
        True,
        False,
        True,
    ]
    assert collect_by_doc_id(with_rule_verdicts(docs_df, []), "kept") == [True] * 4


def test_filter_evaluates_rules_once_without_python_udf_or_shuffle(spark, capsys):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "repeat('a ', int(id)) AS text")
    plan = get_physical_plan(with_rule_verdicts(docs_df).filter("kept"), capsys)
    assert plan.count("Generate") == 1
    assert not [node for node in ("Python", "Exchange") if node in plan]
