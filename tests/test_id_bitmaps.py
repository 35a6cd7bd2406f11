"""Ids missing from raw are found from the stored bitmaps alone, also after a batch is retried."""

from shelfline.operators.id_bitmaps import id_bitmaps, without_loaded_ids, write_id_bitmaps

EDGES = [-(1 << 63), -32769, -32768, -1, 0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, 65537, (1 << 63) - 1]


def _ids(rows):
    return sorted((r.id for r in rows.collect()), key=lambda i: (i is None, i))


def test_every_loaded_id_is_known_and_no_other(spark):
    raw = spark.createDataFrame([(i, k % 3) for k, i in enumerate(EDGES[::2])] + [(EDGES[0], 1), (None, 1)], "id long, batch_lo long")
    asked = spark.createDataFrame([(i,) for i in [*EDGES, 7, 8, 8, None]], "id long")
    assert _ids(without_loaded_ids(asked, id_bitmaps(raw))) == sorted([*EDGES[1::2], 8, 8]) + [None]
    assert _ids(without_loaded_ids(asked, id_bitmaps(raw.limit(0)))) == sorted([*EDGES, 7, 8, 8]) + [None]


def test_a_retried_batch_replaces_its_own_bitmaps(spark, tmp_path):
    path = str(tmp_path / "bitmaps")
    first = spark.range(1, 101).selectExpr("id", "IF(id <= 50, 0L, 50L) AS batch_lo")
    write_id_bitmaps(first, path)
    kept = {str(f) for f in (tmp_path / "bitmaps" / "batch_lo=0").iterdir()}
    write_id_bitmaps(first.where("batch_lo = 50 AND id % 10 <> 0"), path)
    assert {str(f) for f in (tmp_path / "bitmaps" / "batch_lo=0").iterdir()} == kept
    assert _ids(without_loaded_ids(spark.range(1, 103), spark.read.parquet(path))) == [60, 70, 80, 90, 100, 101, 102]
