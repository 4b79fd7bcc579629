"""Column expressions for raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for null text.
MISSING_TEXT = "nan"
# Word delimiters: Unicode whitespace and the four ASCII information separators.
WHITESPACE = r"\p{IsWhite_Space}\x1c-\x1f"


def lowercase_text(text: Column | str) -> Column:
    """Lowercase the text using full Unicode case mapping. Nulls become `MISSING_TEXT`."""
    return F.lower(F.coalesce(text, F.lit(MISSING_TEXT)))


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(
        text, rf"\A[{WHITESPACE}]+|(?<![{WHITESPACE}])[{WHITESPACE}]++\z", ""
    )
