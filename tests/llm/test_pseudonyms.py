"""Tests that pseudonyms are format-preserving, valid, consistent and reversible with the key."""

import re
from datetime import date, timedelta
from ipaddress import ip_address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from catchment.llm.feistel import FeistelCipher
from catchment.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    luhn_remainder,
)
from tests.support import get_physical_plan

# The key and all values are either synthetic or published examples of their format.
KEY = "a key for tests"
VALUES = {
    "card": ["4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"],
    "bank_account": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "social_security_number": ["123-45-6789", "665-01-0001", "667-99-9999"],
    "ip_address": ["192.0.2.255", "10.99.100.9"],
    "date": [
        "2020-02-29",
        "12/31/2099",
        "01.01.1900",
        "1984/07/09",
        "13/01/2020",
        "31/12/2099",
    ],
    "phone": ["+1 (202) 555-0143", "202.555.0143", "+12025550143", "+44 20 7946 0958"],
    "email": ["Jo.Doe+7@mail3.example.com", "a@b.io"],
}
NON_PII_TEXTS = [
    "4111111111111112 and DE89370400440532013001",
    "666-12-3456, 000-12-3456, 123-00-4567, 900-12-3456",
    "256.1.1.1, 01.2.3.4, version 1.2.3.4.5, pi is 3.1415926535897931",
    "2021-02-29, 1899-12-31, 13/13/2020, 31/04/2020, 0000-00-00",
    "Licensed under version 4.0. Call me @ 5, hash ab4111111111111111cd",
]


def pseudonyms(spark, texts, key=KEY):
    return collect_by_doc_id(pseudonymize(documents(spark, texts), key), "text")


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("radices", [[7], [10, 10, 10], [3, 1, 26, 5]])
def test_feistel_cipher_permutes_entire_domain(spark, radices):
    domain = list(map(list, product(*map(range, radices))))
    permuted_col = FeistelCipher(KEY).permute("test", col("digits"), lit(radices))
    outputs = [
        row[0]
        for row in spark.createDataFrame(zip(domain), "digits array<int>")
        .select(permuted_col)
        .collect()
    ]
    assert sorted(outputs) == domain != outputs


def test_values_are_replaced_in_place_and_round_trip(spark):
    cases = [(kind, value) for kind, values in VALUES.items() for value in values]
    texts = [f"{value}!! Écris ({value}), or {value}." for _, value in cases]
    pseudonymized_df = pseudonymize(documents(spark, texts), KEY)
    for (kind, value), row in zip(
        cases, sorted(pseudonymized_df.collect()), strict=True
    ):
        pseudonym = row.text[: len(value)]
        assert pseudonym != value and shape(pseudonym) == shape(value)
        assert (row.text, row.pii_kinds) == (
            texts[row.doc_id].replace(value, pseudonym),
            [kind] * 3,
        )
    assert collect_by_doc_id(depseudonymize(pseudonymized_df, KEY), "text") == texts


def test_pseudonyms_are_valid_and_unique(spark, dice):
    cards = [
        number
        for number in map(str, range(4 * 10**15, 4 * 10**15 + 2_000))
        if luhn_remainder(number) == 0
    ]
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in dice.sample(range(73_049), 200)
    ]
    addresses = [str(ip_address(number)) for number in dice.sample(range(2**32), 200)]
    pseudonymized = pseudonyms(
        spark, cards + dates + addresses + VALUES["bank_account"][:1]
    )
    assert len(set(pseudonymized)) == 601
    assert {(card[0], luhn_remainder(card)) for card in pseudonymized[:200]} == {
        ("4", 0)
    }
    assert all(
        1900 <= date.fromisoformat(day).year < 2100 for day in pseudonymized[200:400]
    )
    assert all(ip_address(address).version == 4 for address in pseudonymized[400:600])
    assert (
        int(
            "".join(
                str(int(char, 36))
                for char in pseudonymized[600][4:] + pseudonymized[600][:4]
            )
        )
        % 97
        == 1
    )


def test_pseudonyms_are_consistent_across_formats_but_differ_across_keys(spark):
    texts = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "2020-03-15T10:30",
        "15.03.2020",
        "JO@B.ORG",
        "jo@b.org",
    ]
    card, spaced_card, timestamp, dotted_date, upper_email, lower_email = pseudonyms(
        spark, texts
    )
    assert (
        card
        == spaced_card.replace(" ", "")
        != pseudonyms(spark, texts, "another key")[0]
    )
    assert timestamp == "-".join(reversed(dotted_date.split("."))) + "T10:30"
    assert upper_email.lower() == lower_email
    assert (
        len(
            {
                re.sub(r"\D", "", phone)[-10:]
                for phone in pseudonyms(spark, VALUES["phone"][:3])
            }
        )
        == 1
    )


def test_month_first_and_day_first_dates_are_consistent_and_reversible(spark):
    def format_date_variants(day):
        return f"{day} {day:%m/%d/%Y}" + (f" {day:%d/%m/%Y}" if day.day > 12 else "")

    texts = [
        format_date_variants(date(2020, 1, 1) + timedelta(offset))
        for offset in range(366)
    ]
    pseudonymized = pseudonyms(spark, texts)
    assert pseudonymized == [
        format_date_variants(date.fromisoformat(text[:10])) for text in pseudonymized
    ]
    assert len(set(pseudonymized)) == 366 and all(
        before != after for before, after in zip(texts, pseudonymized, strict=True)
    )
    assert (
        collect_by_doc_id(depseudonymize(documents(spark, pseudonymized), KEY), "text")
        == texts
    )


def test_non_pii_is_unchanged_and_long_texts_are_fully_scanned(spark):
    texts = [
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        "7" * 100_000,
        "a." * 50_000 + "@",
        "filler 1 " * 100_000 + "192.0.2.1",
    ]
    rows = sorted(pseudonymize(documents(spark, texts), KEY).collect())
    assert [(row.text, row.pii_kinds) for row in rows[:-1]] == [
        (text, []) for text in texts[:-1]
    ]
    assert rows[-1].pii_kinds == ["ip_address"]


def test_plan_has_no_python_udf_shuffle_or_key_and_empty_key_is_rejected(spark, capsys):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(pseudonymize(docs_df, KEY), capsys)
    assert not [
        substring for substring in ("Python", "Exchange", KEY) if substring in plan
    ]
    with pytest.raises(ValueError, match="key"):
        pseudonymize(docs_df, "")
