from pyspark.sql import functions as F

from shelfline.contract import MISSING_TOKENS
from shelfline.functions.cells import is_missing_token, is_unparseable, parse_bigint, parse_double, text_or_null
from pyspark.sql import types as T

CASES = [
    # Made-up cell texts, well-formed and deliberately malformed: text, whole number, fractional number
    ("42", 42, 42.0),
    (" 42 ", 42, 42.0),
    ("+5", 5, 5.0),
    ("-7", -7, -7.0),
    ("1e3", 1000, 1000.0),
    ("1E+2", 100, 100.0),
    ("7.0", 7, 7.0),
    ("3.7", None, 3.7),
    (".5", None, 0.5),
    ("5.", 5, 5.0),
    ("1,000", None, None),
    ("12 units", None, None),
    ("inf", None, None),
    ("-inf", None, None),
    ("NaN", None, None),
    ("1d", None, None),
    ("0x1F", None, None),
    ("７", None, None),
    ("12.5.1", None, None),
    ("--", None, None),
    ("", None, None),
    ("9223372036854775807", 9223372036854775807, 9.223372036854776e18),
    ("9223372036854775808", None, 9.223372036854776e18),
    ("1e19", None, 1e19),
    (None, None, None),
]


def test_number_parsing(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "cell string")
    got = df.select("cell", parse_bigint("cell").alias("whole"), parse_double("cell").alias("frac")).collect()
    want = {c[0]: (c[1], c[2]) for c in CASES}
    for row in got:
        assert (row["whole"], row["frac"]) == want[row["cell"]], row["cell"]


def test_missing_tokens_match_exactly(spark):
    cells = MISSING_TOKENS + [" NA", "na", "Null", "Unknown", "x"]
    df = spark.createDataFrame([(c,) for c in cells] + [(None,)], "cell string")
    got = {r["cell"]: (r["token"], r["text"]) for r in df.select(
        "cell", is_missing_token("cell").alias("token"), text_or_null("cell").alias("text")).collect()}
    for t in MISSING_TOKENS:
        assert got[t] == (True, None)
    for t in [" NA", "na", "Null", "Unknown", "x"]:
        assert got[t] == (False, t)
    assert got[None] == (None, None)


def test_unparseable_excludes_tokens_and_nulls(spark):
    df = spark.createDataFrame([("oops",), ("NA",), (None,), ("3.7",), ("4",)], "cell string")
    got = {r["cell"]: r["bad"] for r in df.select("cell", is_unparseable(F.col("cell"), T.LongType()).alias("bad")).collect()}
    assert got == {"oops": True, "NA": False, None: False, "3.7": True, "4": False}


def test_line_breaks_and_extreme_exponents_are_no_whole_numbers(spark):
    from pyspark.sql import types as T

    from shelfline.functions.cells import parse_number

    cells = ["12\n", "1e2147483647", "1e-2147483648", "0e2147483647", " 12 "]
    rows = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.n for r in rows.select(parse_number("c", T.LongType()).alias("n")).collect()]
    assert got == [None, None, None, 0, 12]


def test_accents_are_composed(spark):
    from shelfline.functions.cells import composed

    rows = spark.createDataFrame([("e\u0301",), ("\u00e9",), (None,)], "t string")
    assert {r[0] for r in rows.select(composed("t")).collect()} == {"\u00e9", None}
