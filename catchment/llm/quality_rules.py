"""Heuristic quality filters: threshold rules compiled into a single projection of built-in Spark functions.

The metrics follow Rae et al., "Scaling language models" (2021), appendix A. No UDFs or shuffles are needed, and
each text is split into words and lines only once.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from catchment.llm.documents import WORD_PATTERN, bind_once, sanitize_text

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"\A\s*[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*\z"
REPEAT_WINDOW_WORDS = 8

# The most common function words in each supported language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from have not or",
    "de": "der die und in den von zu das sich mit des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans au sur par pas il ne",
    "es": "de la que el en y los se del las un por con una no para su al es lo como",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())


@dataclass(frozen=True)
class QualityRule:
    """A threshold rule that passes if the ``count`` statistic, divided by ``per`` if set, is within bounds.

    Bounds are inclusive. A ratio with a zero denominator evaluates to 0.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")


QUALITY_RULES = (
    QualityRule("length", "n_words", at_least=20),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.3),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.4),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def with_rule_verdicts(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Add the text statistics that rules can reference, ``failed_rules`` (in rule order) and the ``kept`` flag.

    Lines are split on line feeds, and lines without a word are ignored. ``n_dup_lines`` counts lines that duplicate
    an earlier line. ``n_repeat_words`` counts words covered by an eight-word window that occurs more than once,
    including its first occurrence. All statistics are 0 for null, empty or blank text. Each row depends only on its
    own full text, so ids may be null or duplicated.
    """

    def evaluate_rules(stats: Column) -> Column:
        failed_rules = array_compact(
            array(*(when(~_passes_rule(rule, stats), rule.name) for rule in rules))
        )
        return stats.withField(
            "failed_rules", failed_rules.cast("array<string>")
        ).withField("kept", size(failed_rules) == 0)

    # A single-row generator computes all fields in one evaluation and blocks filter pushdown, which would repeat it.
    verdict = inline(
        transform(
            array(
                bind_once(
                    sanitize_text(), lambda text: _compute_text_stats(text, stop_words)
                )
            ),
            evaluate_rules,
        )
    )
    output_cols = docs.select(verdict).columns
    return docs.drop(*output_cols).select("*", verdict)


def _passes_rule(rule: QualityRule, stats: Column) -> Column:
    value = (
        coalesce(try_divide(stats[rule.count], stats[rule.per]), lit(0))
        if rule.per
        else stats[rule.count]
    )
    return value.between(rule.at_least, rule.at_most)


def _compute_text_stats(text: Column, stop_words: Collection[str]) -> Column:
    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words,
        lambda words: bind_once(all_lines, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows. Windows are sorted only if two of them have the same hash."""
    window_size = REPEAT_WINDOW_WORDS
    starts = sequence(lit(1), size(words) - window_size + 1)

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, window_size)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(window_size)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_distinct_windows(hashes: Column) -> Column:
        return size(
            array_distinct(
                transform(
                    starts, lambda start: xxhash64(F.slice(hashes, start, window_size))
                )
            )
        )

    n_distinct = bind_once(
        transform(words, lambda word: xxhash64(word)), count_distinct_windows
    )
    exact_count = bind_once(
        bind_once(sort_array(transform(starts, build_window)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        when(size(words) <= window_size, 0)
        .when(n_distinct == size(words) - window_size + 1, 0)
        .otherwise(exact_count)
    )
