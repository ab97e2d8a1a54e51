"""Normalization and classification of free-text mailing addresses, and postal key expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, nullif, rlike, when

from catchment.functions.columns import ColumnOrName
from catchment.functions.text import is_digits, is_full_match

# (pattern, replacement) pairs, applied in order: collapse whitespace, expand "#", strip the trailing period.
ADDRESS_REPLACEMENTS = (
    (r"\s+", " "),
    (r"#\s*", "UNIT "),
    (r"\.\z", ""),
)

# Maps each dwelling type to a regex that must match the entire raw address. The first match takes precedence.
DWELLING_PATTERNS = {
    "APARTMENT": r".*\b(APT|APARTMENT)\s*#?\d+.*",
    "SUITE": r".*\b(STE|SUITE)\s*#?\d+.*",
    "UNIT": r".*\bUNIT\s*#?[A-Z0-9]+.*",
    "PO_BOX": r".*\bPO\s*BOX\s*\d+.*",
}
DEFAULT_DWELLING_TYPE = "SINGLE_FAMILY"

# The columns that make up a postal key, with their number of digits.
POSTAL_KEY_PART_LENGTHS = {"zip5": 5, "zip4": 4, "zip2": 2}
# Placeholder that senders use when the postal key is unknown.
PLACEHOLDER_POSTAL_KEY = "00000000000"


def normalize_address(address: str) -> Column:
    """Normalize an address's case, whitespace and unit designator."""
    return expr(normalize_address_sql(address))


def normalize_address_sql(address: str) -> str:
    """Return the SQL for ``normalize_address``, given a column name or SQL expression."""
    for pattern, replacement in ADDRESS_REPLACEMENTS:
        address = f"regexp_replace({address}, r'{pattern}', '{replacement}')"
    return f"upper(trim({address}))"


def dwelling_type(address: ColumnOrName) -> Column:
    """Classify a raw address by dwelling type, ignoring case."""
    # The definition of \b varies by JVM, so replace it with an explicit ASCII lookbehind.
    type_cases = [
        when(is_full_match(address, "(?i)" + pattern.replace(r"\b", r"(?<!\w)")), name)
        for name, pattern in DWELLING_PATTERNS.items()
    ]
    # Most addresses have no dwelling designator, so prefilter with one search to skip the slower full matches.
    prefilter = "|".join(
        pattern.removeprefix(r".*\b").removesuffix(".*")
        for pattern in DWELLING_PATTERNS.values()
    )
    matched_type = when(rlike(address, lit(f"(?i){prefilter}")), coalesce(*type_cases))
    return coalesce(matched_type, lit(DEFAULT_DWELLING_TYPE))


def postal_key_from_zip_parts() -> Column:
    """Concatenate a mailing record's ZIP parts into a postal key; null if any part is missing or malformed."""
    return concat(
        *(
            when(is_digits(name, length), col(name))
            for name, length in POSTAL_KEY_PART_LENGTHS.items()
        )
    )


def postal_key() -> Column:
    """Return a mailing record's stored postal key, falling back to its ZIP parts if the key is null or empty."""
    stored_key = col("postal_code_ext")
    return coalesce(
        nullif(stored_key, lit("")), postal_key_from_zip_parts(), stored_key
    )


def is_valid_postal_key() -> Column:
    """Check that ``postal_code_ext`` identifies a single mailbox: it is neither empty nor the placeholder."""
    return ~col("postal_code_ext").isin("", PLACEHOLDER_POSTAL_KEY)
