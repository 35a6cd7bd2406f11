import random

from shelfline.operators.ordinal import with_ordinal


def test_ordinal_is_dense_and_ordered(spark):
    rnd = random.Random(7)
    rows = []
    # One hot file holds most lines; a few lines repeat exactly.
    for file_id in range(1, 30):
        n = 3000 if file_id == 5 else rnd.randint(0, 40)
        for line in range(1, n + 1):
            rows.append((rnd.randint(0, 5), file_id, line))
            if line % 97 == 0:
                rows.append(rows[-1])
    df = spark.createDataFrame(rows, "day int, file_id long, line_no int").repartition(7)
    got = [(r["ordinal"], r["day"], r["file_id"], r["line_no"]) for r in
           with_ordinal(df, ["day", "file_id", "line_no"], partitions=11).collect()]
    got.sort()
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [g[1:] for g in got] == sorted(rows)


def test_max_before_matches_a_scan(spark):
    from shelfline.operators.ordinal import with_max_before

    rnd = random.Random(11)
    rows = [(rnd.randint(0, 50), i, rnd.choice([None, rnd.randint(-100, 100)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, i long, v long").repartition(5)
    got = {r["i"]: r["before"] for r in with_max_before(df, ["k", "i"], "v", "before", partitions=7).collect()}
    best = None
    for k, i, v in sorted(rows):
        assert got[i] == best, (k, i)
        if v is not None:
            best = v if best is None else max(best, v)
