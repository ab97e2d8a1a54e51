"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break inside",
    "İß 漢字 😀\x00",
    "x" * 70_000,
]

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "draw",
    "bucket",
    "start",
    "cell",
    "label",
    "spans",
    "identity",
    "_slice",
    "count",
    "a.b",
    "c`d",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(rng, n_words, vocabulary=5_000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples or from texts, which get their index as id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_df(spark, "doc_id bigint, text string", pairs).repartition(3)


def create_edge_case_documents(spark):
    """Create documents with edge-case texts, duplicates, null ids and sources, invalid UTF-8 and extra columns."""
    rows = [
        (doc_id, text, source)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for doc_id, source in [(n, "a"), (None, None)]
    ]
    docs = create_df(spark, "doc_id bigint, text string, source string", rows * 2)
    corrupted = spark.sql("SELECT 99L, string(X'6162ff20c3'), 'b'")
    return docs.union(corrupted).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df, column):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def brute_force_dedup_words(rows, window=13):
    """Yield each document's id, word count and the words left after removing n-grams seen under a smaller id."""
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[tuple(words[start : start + window])] < doc_id
            ):
                removed.update(range(start, start + window))
        yield doc_id, len(words), [
            word for index, word in enumerate(words) if index not in removed
        ]


def simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_strings = [
        f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(bit_strings)))
            for bits in zip(*bit_strings, strict=True)
        ),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_hamming_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def luhn_remainder(number):
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def base_counts(text):
    """Count the words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    starts_by_n_gram = defaultdict(list)
    for start in range(len(words) - 7):
        starts_by_n_gram[tuple(words[start : start + 8])].append(start)
    repeated_positions = {
        start + offset
        for starts in starts_by_n_gram.values()
        if len(starts) > 1
        for start in starts
        for offset in range(8)
    }
    n_symbols = sum(
        count for char, count in Counter(text or "").items() if char in "#*$%&|<>"
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
