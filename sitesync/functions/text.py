"""Normalize free text entered by users and instruments at the sites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    trim,
    unhex,
    upper,
    when,
)

_PLAIN_NUMBER = r"^-?[0-9]{1,15}(\.[0-9]+)?\z"
_PLACEHOLDER_NAME = "unknown"


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def clean_code(column: str) -> Column:
    """Trim and uppercase a barcode, card number or code; null if the result is empty."""
    return null_if_empty(upper(trim(column)))


def clean_name(column: str) -> Column:
    """Lowercase and trim a person's name and collapse spaces; null if empty or a placeholder."""
    name = regexp_replace(trim(lower(column)), " {2,}", " ")
    return nullif(null_if_empty(name), lit(_PLACEHOLDER_NAME))


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal such as `` -4.10`` as a double; null for ``<4.1``, ``4,1`` or words."""
    trimmed = trim(text)
    return when(trimmed.rlike(_PLAIN_NUMBER), trimmed.try_cast("double"))


def is_blank(column: str) -> Column:
    """Check for null, an empty string or the string ``null``, which some site software writes."""
    return coalesce(col(column).isin("", "null"), lit(True))


def digest(column: str) -> Column:
    """Return a 32-byte SHA-256 hash for joining or grouping on long text without shuffling it.

    Null maps to an empty binary value, so nulls match each other and nothing else.
    """
    return coalesce(unhex(sha2(column, 256)), lit(b""))
