import datetime as dt

from shelfline.operators import checkpoints

T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
LOG = "version long, table_name string, last_processed_id long, last_processed_timestamp timestamp, updated_at timestamp, status string"


def log_of(spark, rows):
    return spark.createDataFrame(rows, LOG)


def test_read_missing_and_stored(spark):
    empty = log_of(spark, [])
    assert checkpoints.read_checkpoint(empty)["watermark"] == 0
    stored = log_of(spark, [(1, "supply_chain_data", 0, None, T, "active"),
                            (2, "supply_chain_data", 100, T, T, "active"),
                            (3, "Supply_Chain_Data", 500, T, T, "Active")])
    assert checkpoints.read_checkpoint(stored)["watermark"] == 100
    nulled = log_of(spark, [(1, "s", 10, T, T, "active"), (2, "s", None, None, T, "paused")])
    state = checkpoints.read_checkpoint(nulled, "s")
    assert (state["watermark"], state["status"]) == (0, "paused")


def test_advance_never_moves_back_and_inserts(spark):
    log = log_of(spark, [(1, "supply_chain_data", 100, T, T, "paused")])
    assert checkpoints.advance_row(spark, log, 50) is None
    row = checkpoints.advance_row(spark, log, 150).first()
    assert (row["version"], row["last_processed_id"], row["status"]) == (2, 150, "paused")
    new = checkpoints.advance_row(spark, log, 7, source="other").first()
    assert (new["version"], new["table_name"], new["status"]) == (2, "other", "active")
    reset = checkpoints.reset_row(spark, log).first()
    assert (reset["last_processed_id"], reset["last_processed_timestamp"]) == (0, None)


def test_history_and_anomalies(spark):
    log = log_of(spark, [
        (1, "a", 0, None, T, "active"), (2, "a", 50, T, T, "active"), (3, "a", None, None, T, "active"),
        (4, "a", 20, T, T, "active"), (5, "a", 60, T, T, "deleted"), (6, "a ", 1, T, T, "Active"),
    ])
    hist = {r["table_name"]: r for r in checkpoints.watermark_history(log).collect()}
    assert hist["a"]["versions"] == 5 and hist["a"]["resets"] == 1 and hist["a"]["current_mark"] == 60
    assert hist["a "]["current_status"] == "Active"
    issues = {r["version"]: r["issues"] for r in checkpoints.watermark_anomalies(log).collect()}
    assert issues == {3: ["null_mark"], 4: ["moved_back"], 5: ["bad_status"], 6: ["bad_status"]}


def test_registration(spark):
    log = log_of(spark, [(1, "known", 5, T, T, "active")])
    req = spark.createDataFrame([
        (1, "known", None, T), (2, "new", None, T), (3, "new", "paused", T), (4, None, "active", T),
        (5, "x" * 101, None, T), (6, "bad", "Active", T), (7, "", None, T), (8, "bad", "paused", T),
    ], "request_id long, table_name string, status string, requested_at timestamp")
    out = {r["request_id"]: (r["outcome"], r["status"]) for r in
           checkpoints.registration_outcomes(req, log).collect()}
    assert out == {1: ("exists", None), 2: ("registered", "active"), 3: ("exists", None), 4: ("rejected", None),
                   5: ("rejected", None), 6: ("rejected", None), 7: ("registered", "active"),
                   8: ("registered", "paused")}
    rows = checkpoints.registration_rows(checkpoints.registration_outcomes(req, log), 1).collect()
    assert sorted((r["version"], r["table_name"]) for r in rows) == [(2, "new"), (3, ""), (4, "bad")]
