"""Mistyped names, column dependencies and summaries of deliveries against plain versions, on made-up rows."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfline.contract import NUMERIC_COLUMNS
from shelfline.operators import delivery_summaries, marts, name_typos, quality
from shelfline.operators.dependencies import column_dependencies
from shelfline.plans.store import CLEAN_SCHEMA, STORED_RAW_SCHEMA


def _table(spark, rows, schema=CLEAN_SCHEMA):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def edits(a, b):
    last = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_typos_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(1)
    names = ["", "a", "ab", "\u00e9 c", "x" * 31, "x" * 33, "supplier 1", "supplier 2", "supplier 01"]
    names += ["".join(draw.choices("abc", k=draw.choice([4, 5, 29, 30, 31, 32, 33, 34, 35, 90]))) for _ in range(12)]
    for name in list(names):  # up to three edits away
        for _ in range(3):
            letters = list(name)
            for _ in range(draw.randint(1, 3)):
                at = draw.randint(0, len(letters))
                letters[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "d"])
            names.append("".join(letters))
    names = [n for n in dict.fromkeys(n.strip(" ") for n in names)]
    rows = {n: draw.randint(1, 3) for n in names}
    table = [{"supplier_name": n.upper() if k % 2 else f" {n} "} for n, c in rows.items() for k in range(c)] + [{"sku": None}]
    got = {tuple(r) for r in name_typos.name_typos(_table(spark, table), ["supplier_name"]).collect()}
    number = {n: [d.lstrip("0") for d in re.findall("[0-9]+", n)] for n in names}
    want = set()
    for a, b in combinations(sorted(n.lower() for n in names), 2):
        if number.get(a) == number.get(b) and (d := edits(a, b)) <= 2:
            first, second = sorted((a, b), key=lambda n: (-rows[n] if n in rows else 0, n))
            want.add(("supplier_name", first, second, rows[first], rows[second], d))
    assert got == want and len(want) > 20


def test_dependencies_equal_a_plain_search(spark):
    draw = random.Random(2)
    columns, rows = ["sku", "location", "routes", "supplier_name"], []
    for i in range(400):
        sku = draw.choice([None, *range(60)])
        place = None if sku is None else sku % 5 if draw.random() < 0.98 else 9
        route = draw.randint(0, 3)
        rows.append({"id": i, "sku": str(sku), "location": place and str(place), "routes": str(route), "supplier_name": f"{place} {route}"})
    got = {(tuple(r[0]), *r[1:]) for r in column_dependencies(_table(spark, rows + rows[:50]), columns).collect()}
    want = set()
    for size in (1, 2, 3):
        for some in combinations(sorted(columns), size):
            groups = defaultdict(list)
            for r in rows:
                groups[tuple(r[c] for c in some)].append(r)
            groups = [g for g in groups.values() if len(g) > 1]
            n = sum(map(len, groups))
            for c in columns:
                if c in some or any(c == w[1] and set(w[0]) < set(some) for w in want):
                    continue
                wrong = sum(len(g) - max(Counter(r[c] for r in g).values()) for g in groups)
                if n and wrong <= 0.05 * n:
                    want.add((some, c, n, wrong))
    assert got == want and {len(w[0]) for w in want} == {1, 2}


@pytest.fixture(scope="module")
def found(spark):
    """Summaries of made-up deliveries over three months; one has no lines."""
    draw, lines, heads = random.Random(3), {}, []
    for f in range(1, 13):
        lines[f] = [(f"S{draw.randint(f * 20, f * 20 + 80)}" if k % 9 else None, None if f == 3 else round(draw.gauss(f, 5), draw.choice([0, 2])))
                    for k in range(0 if f == 5 else 300)]
        heads.append((f, dt.datetime(2026, 5 + f // 5, f, tzinfo=dt.timezone.utc)))
    rows = [(f, s, *[p if c == "price" else None for c in NUMERIC_COLUMNS]) for f, some in lines.items() for s, p in some]
    conformed = spark.createDataFrame(rows, "file_id long, sku string, " + ", ".join(f"{c} double" for c in NUMERIC_COLUMNS)).repartition(4)
    return lines, delivery_summaries.summaries(conformed, spark.createDataFrame(heads, "file_id long, arrived_at timestamp")).checkpoint()


def test_turnover_between_months(found):
    lines, table = found
    months = defaultdict(set)
    for f, some in lines.items():
        months[dt.date(2026, 5 + f // 5, 1)] |= {s for s, _ in some if s}
    want = {(a, b, len(months[a] & months[b]), len(months[b] - months[a]), len(months[a] - months[b])) for a, b in combinations(sorted(months), 2)}
    assert {tuple(r) for r in delivery_summaries.sku_turnover(table).collect()} == want


def test_drift_against_all_earlier_deliveries(found):
    lines, table = found
    got = {r.file_id: r for r in delivery_summaries.numeric_drift(table).collect() if r.column_name == "price"}
    earlier = []
    for f, some in lines.items():
        own = [p for _, p in some if p is not None]
        assert (got[f].value_count, got[f].earlier_count) == (len(own), len(earlier))
        if own and earlier:
            at = np.array(own + earlier)
            gap = [np.searchsorted(np.sort(v), at, "right") / len(v) for v in (own, earlier)]
            assert abs(got[f].drift - np.abs(gap[0] - gap[1]).max()) <= 0.02
        else:
            assert got[f].drift is None
        earlier += own


def test_layer_checks(spark):
    stamp = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = [{"id": i, "batch_lo": 0, "inserted_at": stamp, "sku": s, "product_type": t, "price": -1.0}
            for i, s, t in [(1, "A", "x"), (1, "A", "y"), (2, None, "x"), (3, "B", None)]]
    cleaned = _table(spark, [{"id": 1, "sku": "A"}, {"id": 9, "sku": "Z"}])
    got = {r.check_name: (r.checked, r.failed, r.passed) for r in quality.layer_checks(_table(spark, rows, STORED_RAW_SCHEMA), cleaned).collect()}
    assert got == {"unique_id": (4, 1, False), "filled_sku": (4, 1, False), "no_negatives": (4, 0, True), "one_type_per_sku": (2, 1, False),
                   "clean_from_raw": (2, 1, False), "clean_complete": (3, 2, False)}
    assert all(r.passed for r in quality.layer_checks(_table(spark, [], STORED_RAW_SCHEMA), cleaned.limit(0)).collect())


def test_stockout_risk(spark):
    at = [dt.datetime(2026, 5, d, 23, tzinfo=dt.timezone.utc) for d in (1, 2, 10)]
    rows = [(1, 1, 1, at[0], "A", 30, 5, 4), (1, 2, 1, at[1], "A", 40, 5, 4), (2, 1, 1, at[0], "A", None, 6, None), (3, 1, 1, at[0], "B", 100, 20, 3),
            (None, 1, 1, at[0], "B", 9, 9, 9), (4, 1, 1, at[0], None, 5, 5, 5), (5, 1, 1, at[0], "C", 0, 1, 1)]
    lines = spark.createDataFrame(rows, "id long, file_id long, line_no int, arrived_at timestamp, sku string, number_of_products_sold long, stock_levels long, lead_times long")
    days = spark.createDataFrame([(t,) for t in at], "arrived_at timestamp")
    got = {r.sku: tuple(r)[1:] for r in marts.stockout_risk(lines, days).collect()}
    assert got == {"A": (4.0, 6, None, 1.5, False), "B": (10.0, 20, 3, 2.0, True), "C": (0.0, 1, 1, None, False)}
    assert marts.stockout_risk(lines.limit(0), days.limit(0)).count() == 0


def test_column_dependencies_in_short_stretches(spark, monkeypatch):
    from shelfline.operators import dependencies

    # Each of 40 values of a has one b but for a single row; c is unrelated.
    rows = [(i, f"a{i % 40}", "odd" if i == 7 else f"b{i % 40 % 6}", f"c{i * i % 7}") for i in range(400)]
    table = spark.createDataFrame(rows, "id long, a string, b string, c string")
    monkeypatch.setattr(dependencies, "STRETCH_ROWS", 5)
    got = [(r[0], *r[1:]) for r in dependencies.column_dependencies(table, ["a", "b", "c"]).collect()]
    assert (["a"], "b", 400, 1) in got
    assert not any(s == ["a"] and c == "c" for s, c, *_ in got)
