"""Column expressions and naming helpers shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)

from ratemill.functions.sql import quote

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by name, quoting it to allow special characters."""
    return col(quote(name))


def text_or_empty(name: str) -> Column:
    """Return a text column with NULL replaced by an empty string."""
    return coalesce(column(name), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names, name = {name.lower() for name in df.columns}, f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Uses ``lower`` as a fast path for ASCII-only text."""
    is_ascii = octet_length(text) == char_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
