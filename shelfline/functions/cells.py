"""Column expressions for delivered cell text: missing tokens and number parsing.

All but ``composed`` are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.contract import INTEGER_PATTERN, MISSING_TOKENS, NUMBER_PATTERN


def _is_whole(c: Column, pattern: str) -> Column:
    """True when the pattern matches the whole text; a line break at the end counts as text."""
    return c.rlike(rf"\A(?:{pattern})\z")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: str | Column) -> Column:
    """True when the cell equals one of the missing-value tokens exactly; null for a null cell."""
    return _col(c).isin(MISSING_TOKENS)


def text_or_null(c: str | Column) -> Column:
    """The cell text, or null when it is a missing token. Other text is kept exactly."""
    c = _col(c)
    return F.when(~is_missing_token(c), c)


def is_number_text(c: str | Column) -> Column:
    """True when the cell, trimmed of spaces, is a decimal number in plain or exponent form."""
    return _is_whole(F.trim(_col(c)), NUMBER_PATTERN)


def parse_double(c: str | Column) -> Column:
    """The nearest double of a number cell; null for anything that is not a number."""
    trimmed = F.trim(_col(c))
    return F.when(_is_whole(trimmed, NUMBER_PATTERN), trimmed.try_cast(T.DoubleType()))


def parse_bigint(c: str | Column) -> Column:
    """A whole number: the cell, trimmed of spaces, must be a number whose value is integral and
    within bigint range ('1e3' is 1000; '3.7', '1e-19' and '1e19' are null).

    Plain integers are cast directly. For other forms the decision is exact and made on the
    digits, without arithmetic: with the mantissa's digits stripped of trailing zeros, the value
    is integral when they all lie before the decimal point once it is moved by the exponent; it
    is below 1e19 when at most 19 digits, leading zeros aside, lie before that point. Only such
    values are cast, through decimal(38, 18), which holds them exactly."""
    t = F.trim(_col(c))
    int_part = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    digits = F.concat(int_part, F.regexp_extract(t, r"^[+-]?[0-9]*\.?([0-9]*)", 1))
    significant = F.length(F.regexp_replace(digits, r"0+$", ""))
    leading_zeros = F.length(digits) - F.length(F.regexp_replace(digits, r"^0+", ""))
    exp_text = F.regexp_extract(t, r"[eE]([+-]?[0-9]+)$", 1)
    # Null when the exponent does not fit an int: only zero is then integral and in range.
    exponent = F.coalesce(exp_text.try_cast(T.IntegerType()), F.when(exp_text == "", F.lit(0))).cast(T.LongType())
    point = F.length(int_part) + exponent
    whole = (
        F.when(significant == 0, F.lit(0).cast(T.LongType()))
        .when(exponent.isNull() | (significant > point) | (point - leading_zeros > 19),
              F.lit(None).cast(T.LongType()))
        .otherwise(t.try_cast(T.DecimalType(38, 18)).try_cast(T.LongType()))
    )
    return F.when(_is_whole(t, INTEGER_PATTERN), t.try_cast(T.LongType())).when(_is_whole(t, NUMBER_PATTERN), whole)


def parse_number(c: str | Column, data_type: T.DataType) -> Column:
    """Parse a cell into a whole or fractional number column."""
    if isinstance(data_type, T.LongType):
        return parse_bigint(c)
    return parse_double(c)


def is_unparseable(c: str | Column, data_type: T.DataType) -> Column:
    """True for a present cell that is neither a missing token nor a number of the column's type."""
    c = _col(c)
    return c.isNotNull() & ~is_missing_token(c) & parse_number(c, data_type).isNull()


@F.arrow_udf(T.StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text in composed Unicode form (NFC), for which Spark has no function. Meant for distinct values."""
    from unicodedata import normalize

    # Arrow's own function leaves accents apart in some versions, whatever form is asked for.
    return pa.array([None if t is None else normalize("NFC", t) for t in text.to_pylist()], pa.string())
