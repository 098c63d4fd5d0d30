"""SQL expressions for parsing text: line splitting, CSV fields and strict numeric parsing."""

import re

from ratemill.functions.sql import string

# Possessive quantifiers avoid backtracking on very long fields.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def parse_integer(text: str) -> str:
    """Parse optionally signed digits as a bigint. Malformed or out-of-range values become NULL."""
    return (
        f"IF({text} RLIKE {string(INTEGER_PATTERN)}, try_cast({text} AS BIGINT), NULL)"
    )


def parse_decimal(text: str) -> str:
    """Parse a decimal number with an optional exponent as a double. Malformed or non-finite values become NULL."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE {string(DECIMAL_PATTERN)} AND abs({value}) < double('inf'), {value}, NULL)"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {string(WHITE_SPACE)})"


def strip_carriage_return(line: str) -> str:
    """Remove a single trailing carriage return, if present."""
    return f"IF(endswith({line}, '\\r'), left({line}, length({line}) - 1), {line})"


def lines(text: str) -> str:
    """Split text into lines on LF, CRLF or CR. A trailing line break does not add an empty line."""
    lf_text = f"replace(replace({text}, '\\r\\n', '\\n'), '\\r', '\\n')"
    body = f"IF(endswith({text}, '\\n') OR endswith({text}, '\\r'), left({lf_text}, length({lf_text}) - 1), {lf_text})"
    return f"IF({text} = '', array(), split({body}, '\\n'))"


def split_csv_line(line: str, separator: str = ",") -> str:
    """Split a CSV line into any number of fields. Fields are unquoted but not trimmed."""
    sep_regex = re.escape(separator)
    field_pattern = string(f"({QUOTED_FIELD_PATTERN}|[^{sep_regex}]*+){sep_regex}")
    fields = (
        f"regexp_extract_all(concat({line}, {string(separator)}), {field_pattern}, 1)"
    )
    is_quoted = (
        "length(field) > 1 AND startswith(field, '\"') AND endswith(field, '\"')"
    )
    unquoted = f"IF({is_quoted}, replace(substring(field, 2, length(field) - 2), '\"\"', '\"'), field)"
    return f"IF(contains({line}, '\"'), transform({fields}, field -> {unquoted}), split({line}, {string(sep_regex)}))"
