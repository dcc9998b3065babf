"""Text cleaning applied before writing to the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Warehouse conventions: maximum lengths of short and long text in code points, unsupported
# characters, and the placeholder for a missing dimension attribute.
SHORT_TEXT_LENGTH = 190
LONG_TEXT_LENGTH = 3000
UNSUPPORTED_CHARS_PATTERN = r"[^\x20-\x7F]"
NOT_AVAILABLE = "Not Available"


def truncate_text(text: Column, limit: int = SHORT_TEXT_LENGTH) -> Column:
    """Truncate `text` to `limit` code points to fit its warehouse column."""
    return F.substring(text, 1, limit)


def strip_non_ascii(text: Column) -> Column:
    """Remove characters outside U+0020-U+007F, including line breaks, tabs and accented letters."""
    return F.regexp_replace(text, UNSUPPORTED_CHARS_PATTERN, "")


def blank_to_null(text: Column, spaces: bool = False) -> Column:
    """Convert empty strings (and space-only strings if `spaces`) to null. Does not trim values."""
    if spaces:
        return F.when(F.rtrim(text) != "", text)
    return F.nullif(text, F.lit(""))


def clean_text(text: Column, limit: int = SHORT_TEXT_LENGTH) -> Column:
    """Truncate, strip unsupported characters, then convert empty results to null."""
    return blank_to_null(strip_non_ascii(truncate_text(text, limit)))


def fill_not_available(text: Column, blanks: bool = False) -> Column:
    """'Not Available' for null and, with `blanks`, for empty or all-space text."""
    return F.coalesce(
        blank_to_null(text, spaces=True) if blanks else text, F.lit(NOT_AVAILABLE)
    )
