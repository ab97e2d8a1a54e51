"""String normalization and full-string regex matching."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim, upper

from catchment.functions.columns import ColumnOrName, as_column


def upper_trim(text: ColumnOrName) -> Column:
    """Uppercase the text and trim leading and trailing spaces. Tabs and line breaks are preserved."""
    return upper(trim(text))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check that the pattern matches the entire string, with ``.`` matching anything but a line feed.

    ``rlike`` alone matches substrings, and ``^...$`` would accept a trailing line break.
    """
    return as_column(text).rlike(rf"(?d)\A(?:{pattern})\z")


def is_digits(text: ColumnOrName, length: int) -> Column:
    """Check that the text is exactly ``length`` ASCII digits."""
    return is_full_match(text, f"[0-9]{{{length}}}")


def first_word(text: ColumnOrName) -> Column:
    """Return the text before the first space: the whole string if it has none, empty if it starts with one."""
    return substring_index(text, " ", 1)
