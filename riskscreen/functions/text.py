"""Column expressions that read dirty text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never fail under ANSI mode: casts are guarded by a pattern
and use try_cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, DataType

# A decimal number: optional sign, ASCII digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Blood pressure that is exactly two integers around one slash.
PAIR_PATTERN = r"^[+-]?[0-9]+/[+-]?[0-9]+$"
# Flag words, after trimming and lower-casing.
TRUE_WORDS = ("1", "true", "t", "yes", "y")
FALSE_WORDS = ("0", "false", "f", "no", "n")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space trimmed around values: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_space(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines).

    A character-set trim rather than a regular expression: it runs on every
    input field of every request, so it stays a plain scan of the ends.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def finite_or_null(c) -> Column:
    """NaN and infinities become null; other doubles pass."""
    x = _col(c).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def parse_number(c) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    t = trim_space(_col(c).cast("string"))
    return finite_or_null(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))


def is_number_text(c) -> Column:
    """True when the text reads as a decimal number (null for null)."""
    return trim_space(_col(c).cast("string")).rlike(NUMBER_PATTERN)


def parse_flag(c, data_type: DataType | None = None) -> Column:
    """Read a 0/1 flag from text, booleans or numbers.

    Text is trimmed and lower-cased and must be one of the flag words; booleans
    give 1/0; integers pass unclamped; finite floats are truncated toward zero.
    Anything else is null.
    """
    col = _col(c)
    if data_type is None or isinstance(data_type, StringType):
        t = F.lower(trim_space(col.cast("string")))
        return (
            F.when(t.isin(*TRUE_WORDS), F.lit(1))
            .when(t.isin(*FALSE_WORDS), F.lit(0))
            .otherwise(F.lit(None).cast("int"))
        )
    if isinstance(data_type, BooleanType):
        return col.cast("int")
    if isinstance(data_type, NumericType):
        x = finite_or_null(col)
        return F.when(x.isNotNull(), F.when(x < 0, F.ceil(x)).otherwise(F.floor(x)).cast("long").try_cast("int"))
    raise TypeError(f"cannot read a flag from {data_type.simpleString()}")


def truncate_flag(c) -> Column:
    """A double flag with NaN and infinities removed and the value truncated toward zero."""
    x = finite_or_null(c)
    return F.when(x < 0, F.ceil(x)).otherwise(F.floor(x)).cast("double")


def strip_spaces(c) -> Column:
    """Cast to text and remove every U+0020 space; other white space stays."""
    return F.replace(_col(c).cast("string"), F.lit(" "), F.lit(""))


def pair_parts(c) -> tuple[Column, Column]:
    """Systolic and diastolic values of a 'a/b' text; both null unless both read."""
    parts = F.split(trim_space(_col(c).cast("string")), "/", -1)
    first = parse_number(F.get(parts, 0))
    second = parse_number(F.get(parts, 1))
    ok = first.isNotNull() & second.isNotNull()
    return F.when(ok, first), F.when(ok, second)


def pair_is_valid(c) -> Column:
    """Exactly two signed integers around one slash once spaces are removed; null is invalid."""
    return F.coalesce(strip_spaces(c).rlike(PAIR_PATTERN), F.lit(False))
