"""The number parser against a plain-Python parser over generated cell texts."""

import re
from decimal import MAX_EMAX, MIN_EMIN, Context, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.contract import NUMBER_PATTERN
from shelfline.functions.cells import parse_bigint, parse_double

PIECES = st.sampled_from(["0", "1", "7", "42", "9", "00", ".", "-", "+", "e", "E", " ", "3.7", "1e3", "x",
                          ",", "inf", "NaN", "７", "9223372036854775807", "9223372036854775808", "e-2", "e+19"])
CELLS = st.lists(st.lists(PIECES, min_size=0, max_size=6).map("".join), min_size=50, max_size=200)


def python_whole(text):
    t = text.strip(" ")
    if not re.fullmatch(NUMBER_PATTERN, t):
        return None
    mantissa, _, exponent = t.lower().partition("e")
    if not re.search(r"[1-9]", mantissa):
        return 0
    shift = int(exponent or "0")
    if abs(shift) > 10_000:
        return None
    with localcontext(Context(prec=20_000, Emax=MAX_EMAX, Emin=MIN_EMIN)):
        d = Decimal(mantissa).scaleb(shift)
        if d != d.to_integral_value() or not (-(2 ** 63) <= d <= 2 ** 63 - 1):
            return None
        return int(d)


def python_fractional(text):
    t = text.strip(" ")
    return float(t) if re.fullmatch(NUMBER_PATTERN, t) else None


@settings(max_examples=15, deadline=None)
@given(CELLS)
def test_parser_matches_python(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    for row in df.select("cell", parse_bigint("cell").alias("w"), parse_double("cell").alias("f")).collect():
        assert row["w"] == python_whole(row["cell"]), row["cell"]
        assert row["f"] == python_fractional(row["cell"]), row["cell"]
