"""Format-preserving pseudonymization of PII in text, using only built-in Spark functions.

Candidates are matched by regex and validated with a checksum, range or calendar check. Each value is then mapped
by a keyed permutation to a valid value of the same type and formatted with the original punctuation. The mapping
is deterministic across documents and runs, is collision-free, and needs no lookup table of originals. Anyone with
the key can reverse it. Derived keys appear in Spark query plans and event logs, so protect those as you would
the key itself.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    floor,
    forall,
    format_string,
    inline,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    split_part,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from catchment.llm.documents import ROW_COL, bind_once, unpack_columns
from catchment.llm.feistel import FeistelCipher

# Dates are permuted within this 200-year range, which contains 17 * 4,297 days.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
DAY_RADICES = (17, 4_297)
DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd/MM/yyyy": r"(?:1[3-9]|[23]\d)/\d\d/\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
}

# For a given key, the probability that any date needs more cycle-walking steps than this is below 1e-23.
_MAX_CYCLE_WALK_STEPS = 128

# A numeric match must not be adjacent to a letter, digit or decimal part. A date may be followed by a time.
_START_BOUNDARY = r"(?=[A-Z0-9(+])(?<![A-Za-z0-9])(?<!\d[.])"
_END_BOUNDARY = r"(?![A-SU-Za-z0-9]|T(?!\d\d:)|[.]\d)"


@dataclass(frozen=True)
class PiiType:
    """A type of PII. ``replace`` returns the pseudonym for a match of ``pattern``, or null if the match is invalid."""

    name: str
    pattern: str
    replace: Callable[[Column, FeistelCipher], Column]


def _pseudonymize_card(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""

    def luhn_sum(digits: Column) -> Column:
        weighted = transform(reverse(digits), lambda digit, i: digit * (i % 2 + 1))
        return aggregate(
            weighted,
            lit(0),
            lambda acc, value: acc + value % 10 + (value > 9).cast("int"),
        )

    def append_check_digit(payload: Column) -> Column:
        return array_append(payload, pmod(-luhn_sum(array_append(payload, 0)), lit(10)))

    def build_pseudonym(digits: Column) -> Column:
        account = _permute_decimal("card", F.slice(digits, 2, size(digits) - 2), cipher)
        pseudonym = bind_once(
            concat(F.slice(digits, 1, 1), account), append_check_digit
        )
        return when(luhn_sum(digits) % 10 == 0, _replace_digits(match, pseudonym))

    return bind_once(_extract_digits(match), build_pseudonym)


def _pseudonymize_iban(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize the digits of an IBAN, preserving its letters and recomputing the check digits."""

    def mod97(iban: Column) -> Column:
        rotated = regexp_replace(F.replace(iban, lit(" ")), r"\A(.{4})(.*)", "$2$1")
        values = transform(
            split(rotated, ""), lambda char: conv(char, 36, 10).cast("int")
        )
        return aggregate(
            values,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )

    def set_check_digits(iban: Column) -> Column:
        return overlay(iban, format_string("%02d", 98 - mod97(iban)), 3)

    account = _permute_decimal(
        "bank_account", _extract_digits(substr(match, lit(5))), cipher
    )
    pseudonym = bind_once(
        _replace_digits(match, concat(lit([0, 0]), account)), set_check_digits
    )
    return when(
        (mod97(match) == 1) & substring(match, 3, 2).between("02", "98"), pseudonym
    )


def _pseudonymize_ssn(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN. In a valid SSN no part is 0, and the area number is below 900 and not 666."""
    area, group, serial = (
        split_part(match, lit("-"), lit(part)).cast("int") for part in (1, 2, 3)
    )
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    pseudonym = bind_once(
        cipher.permute("social_security_number", ranks, lit([898, 99, 9_999])),
        format_ssn,
    )
    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), pseudonym
    )


def _pseudonymize_phone(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number of 8 to 15 digits, preserving country code 1 or the first two digits of any other."""

    def build_pseudonym(digits: Column) -> Column:
        prefix_len = when(match.rlike(r"\A\+[2-9]"), 2).otherwise(size(digits) - 10)
        number = _permute_decimal(
            "phone", F.slice(digits, prefix_len + 1, size(digits)), cipher
        )
        return when(
            size(digits).between(8, 15),
            _replace_digits(match, concat(F.slice(digits, 1, prefix_len), number)),
        )

    return bind_once(_extract_digits(match), build_pseudonym)


def _pseudonymize_ip_address(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = split(match, r"\.")
    offsets = lit([0, 10, 100])
    radices = lit([10, 90, 156])
    ranks = transform(
        octets, lambda octet: octet.cast("int") - offsets[length(octet) - 1]
    )
    permuted = cipher.permute(
        "ip_address", ranks, transform(octets, lambda octet: radices[length(octet) - 1])
    )
    new_octets = zip_with(
        octets,
        permuted,
        lambda octet, rank: (rank + offsets[length(octet) - 1]).cast("string"),
    )
    is_valid = forall(
        octets, lambda octet: (octet.cast("int") <= 255) & ~octet.rlike(r"\A0\d")
    )
    return when(is_valid, concat_ws(".", new_octets))


def _pseudonymize_date(layout: str, match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a date in the format ``layout``. A given date maps to the same date in every format."""
    year, month, day = (
        substring(match, layout.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    )

    def build_pseudonym(parsed_date: Column) -> Column:
        template = layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        formatted = regexp_replace(
            _permute_day(parsed_date, cipher).cast("string"),
            r"(\d+)-(\d+)-(\d+)",
            template,
        )
        return when(parsed_date.between(FIRST_DAY, LAST_DAY), formatted)

    return bind_once(concat_ws("-", year, month, day).try_cast("date"), build_pseudonym)


def _permute_day(original_date: Column, cipher: FeistelCipher) -> Column:
    """Permute a date, preserving whether its day of month exceeds 12 so slash-separated dates parse in the same order.

    Uses cycle walking: the permutation over all dates is reapplied until the result is in the same group as the
    input, which gives a separate permutation of each group.
    """
    _, low_radix = DAY_RADICES

    def cycle_walk(day: Column, step: Column) -> Column:
        day_index = datediff(day, lit(FIRST_DAY))
        permuted = cipher.permute(
            "date",
            array(floor(day_index / low_radix), day_index % low_radix),
            lit(list(DAY_RADICES)),
        )
        next_day = bind_once(
            permuted,
            lambda digits: date_add(lit(FIRST_DAY), digits[0] * low_radix + digits[1]),
        )
        is_done = (step > 0) & (
            (dayofmonth(day) > 12) == (dayofmonth(original_date) > 12)
        )
        return when(is_done, day).otherwise(next_day)

    return aggregate(
        sequence(lit(0), lit(_MAX_CYCLE_WALK_STEPS)), original_date, cycle_walk
    )


def _pseudonymize_email(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving the top-level domain and each character's class and case."""
    prefix = regexp_extract(match, r"(.*)\.", 1)
    tld = regexp_extract(match, r"\.[^.]*\z", 0)
    chars = regexp_extract_all(prefix, lit("[A-Za-z0-9]"), 0)
    ranks = transform(
        chars,
        lambda char: when(char <= "9", F.ascii(char) - 48).otherwise(
            F.ascii(char) % 32 - 1
        ),
    )
    radices = transform(
        chars, lambda char: when(char <= "9", 10).otherwise(len(string.ascii_lowercase))
    )
    shifts = zip_with(
        cipher.permute("email", ranks, radices), ranks, lambda new, old: new - old
    )
    new_chars = zip_with(
        chars, shifts, lambda char, shift: F.char(F.ascii(char) + shift)
    )
    return concat(_interleave(split(prefix, "[A-Za-z0-9]"), new_chars), tld)


def _number(
    name: str, pattern: str, replace: Callable[[Column, FeistelCipher], Column]
) -> PiiType:
    return PiiType(name, f"{_START_BOUNDARY}(?:{pattern}){_END_BOUNDARY}", replace)


# If several patterns match at the same position, the first takes precedence. Every match contains a digit or "@".
PII_TYPES = (
    PiiType(
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    _number(
        "bank_account",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2}(?: ?[A-Z0-9]{3}\d){0,5}(?: ?\d{1,3})?",
        _pseudonymize_iban,
    ),
    _number(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    _number("social_security_number", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _number("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    *(
        _number("date", pattern, partial(_pseudonymize_date, layout))
        for layout, pattern in DATE_FORMATS.items()
    ),
    _number(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    _number(
        "phone",
        r"\+1\d{10}|\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d",
        _pseudonymize_phone,
    ),
)


def pseudonymize(
    docs: DataFrame, key: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Pseudonymize the PII in ``text`` and add ``pii_kinds``, the type of each replaced value in order of appearance.

    Text length and all other characters are preserved, and candidates that fail validation are left unchanged.
    Null text stays null, and both null and empty text get an empty ``pii_kinds``. Each row depends only on its own
    full text, so ids may be null or duplicated. No shuffle is required.

    Slash-separated dates are parsed month first unless the first field exceeds 12. Matches do not overlap, so an
    invalid candidate hides any value that starts inside it, e.g. when a year directly precedes a card number
    written in groups of four.
    """
    return _replace_pii(docs, FeistelCipher(key), pii_types)


def depseudonymize(
    docs: DataFrame, key: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _replace_pii(docs, FeistelCipher(key, inverse=True), pii_types)


def _replace_pii(
    docs: DataFrame, cipher: FeistelCipher, pii_types: Sequence[PiiType]
) -> DataFrame:
    if not cipher.key:
        raise ValueError("pseudonyms need a key")
    text = col("text")
    combined_pattern = "|".join(f"(?:{pii_type.pattern})" for pii_type in pii_types)

    def resolve_match(match: Column) -> Column:
        def add_branch(fallback: Column, pii_type: PiiType) -> Column:
            replacement = struct(
                lit(pii_type.name).alias("kind"),
                pii_type.replace(match, cipher).alias("pseudonym"),
            )
            return when(
                match.rlike(rf"\A(?:{pii_type.pattern})\z"), replacement
            ).otherwise(fallback)

        return reduce(add_branch, reversed(pii_types), lit(None))

    def rewrite_text(matches: Column, resolved: Column) -> Column:
        values = zip_with(
            resolved["pseudonym"],
            matches,
            lambda pseudonym, match: coalesce(pseudonym, match),
        )
        new_text = when(
            size(matches) > 0, _interleave(split(text, combined_pattern), values)
        ).otherwise(text)
        replaced = F.filter(resolved, lambda value: value["pseudonym"].isNotNull())
        return struct(new_text.alias("new_text"), replaced["kind"].alias("pii_kinds"))

    candidates = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(combined_pattern), 0)
    ).otherwise(array())
    result = bind_once(
        candidates,
        lambda matches: bind_once(
            transform(matches, resolve_match),
            lambda resolved: rewrite_text(matches, resolved),
        ),
    )
    rewritten_df = docs.select(struct("*").alias(ROW_COL), inline(array(result)))
    return unpack_columns(
        rewritten_df.withColumnRenamed("new_text", "text"), "text", "pii_kinds"
    )


def _extract_digits(match: Column) -> Column:
    return regexp_extract_all(match, lit(r"\d"), 0).cast("array<int>")


def _permute_decimal(domain: str, digits: Column, cipher: FeistelCipher) -> Column:
    return cipher.permute(domain, digits, array_repeat(lit(10), size(digits)))


def _replace_digits(match: Column, digits: Column) -> Column:
    return _interleave(split(match, r"\d"), digits.cast("array<string>"))


def _interleave(separators: Column, values: Column) -> Column:
    return concat_ws(
        "",
        zip_with(
            separators, values, lambda separator, value: concat_ws("", separator, value)
        ),
    )
