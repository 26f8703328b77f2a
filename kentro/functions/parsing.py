"""Parse numbers, vectors and words from text. Malformed input yields null instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal number such as 12, -0.5, 5., .5 or 1E-2. Possessive quantifiers prevent
# backtracking and stack overflows on very long lines.
NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# A word is a maximal run of ASCII letters, digits and underscores.
WORD = r"[a-z0-9_]+"

_FIELD = rf"[ \t]*+{NUMBER}[ \t]*+"
_NUMBER_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+,*+\z"


def parse_numbers(line: Column) -> Column:
    """Parse a line of comma-separated numbers, returning null if it contains anything else.

    Trailing commas are ignored, as are spaces and tabs around a number. Values that overflow a
    double are parsed as infinity.
    """
    fields = F.split(F.rtrim(line, F.lit(",")), ",")
    return F.when(line.rlike(_NUMBER_LINE), fields.cast("array<double>"))


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty or contains only spaces and tabs."""
    return line.isNull() | (F.btrim(line, F.lit(" \t")) == "")


def json_number(document: Column, field: str) -> Column:
    """Extract a top-level JSON field, returning null unless it is an unquoted number."""
    # Spark stops parsing after the first complete value. To detect trailing content, wrap the
    # document in an array followed by a sentinel: its own hash, which it cannot forge. The
    # sentinel is the second element only if the document is exactly one complete JSON value.
    sentinel = F.md5(document)
    parsed = F.from_json(
        F.concat(
            F.lit("["), document, F.lit(f',{{"{field}_end":"'), sentinel, F.lit('"}]')
        ),
        f"array<struct<`{field}`: double, `{field}_end`: string>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return F.when(F.get(parsed, 1)[f"{field}_end"] == sentinel, F.get(parsed, 0)[field])


def words(text: Column | str, pattern: str = WORD) -> Column:
    """Tokenize text into lowercase words, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
