"""Text parsing expressions for broker payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer: optional sign, digits only, no spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with optional exponent, or one of the special values;
# white space around it is allowed.
DECIMAL_PATTERN = (
    r"^\p{IsWhite_Space}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)"
    r"\p{IsWhite_Space}*\z"
)
# Null, empty or only Unicode white space (tab and U+3000 included).
BLANK_PATTERN = r"^\p{IsWhite_Space}*\z"
# Digits as a JSON number or a quoted decimal string gives for an integer field.
JSON_INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value) -> Column:
    """Binary payload as UTF-8 text; invalid bytes become U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(value).cast("string"))


def split_fields(line, max_fields: int = -1) -> Column:
    """Split a line at commas and drop trailing empty fields.

    ``"a,b,,"`` gives ``[a, b]``; interior empty fields are kept. With
    ``max_fields`` the last element holds the unsplit rest of the line, so a
    long tail beyond the fields a job reads is not cut up.
    """
    return F.split(F.rtrim(_col(line), F.lit(",")), ",", max_fields)


def strict_long(text) -> Column:
    """Base-10 long with optional sign and no spaces; otherwise null."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def strict_int(text) -> Column:
    """Base-10 int with optional sign and no spaces; otherwise null."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_double(text) -> Column:
    """Decimal number (exponent, NaN and +-Infinity allowed, white space
    around it allowed); otherwise null."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(F.regexp_replace(c, r"\p{IsWhite_Space}+", " ")).try_cast("double"))


def json_int(text) -> Column:
    """An integer field read from JSON as text: a number or a string of digits."""
    c = _col(text)
    return F.when(c.rlike(JSON_INTEGER_PATTERN), c.try_cast("int"))


def json_long(text) -> Column:
    """A long field read from JSON as text: a number or a string of digits."""
    c = _col(text)
    return F.when(c.rlike(JSON_INTEGER_PATTERN), c.try_cast("long"))


def is_blank(text) -> Column:
    """True for null, empty or only Unicode white space. The text ``null`` is not blank."""
    c = _col(text)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def not_blank(text) -> Column:
    return ~is_blank(text)


def text_or_null_word(c) -> Column:
    """The value as text, with null written as the word ``null`` (as when
    string-concatenating a missing value)."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))
