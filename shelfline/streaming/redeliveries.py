"""Delivered lines read as a stream, each passed on once however often its file is delivered again.

A line is known by its file name and a digest of its line number, id and values. The stream's state holds one digest
and time for each line that passed, in its checkpoint location, and drops them when the line is no longer held back. On a cluster, keep
that state on disk (``spark.sql.streaming.stateStore.providerClass`` of ``session.CLUSTER_CONF``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfline.contract import business_fields
from shelfline.plans.store import read_or_empty
from shelfline.sources import feed as feed_src
from shelfline.streaming.deliveries import delivery_stream

HOLD_HOURS = 168
# Deliveries may land this much out of order before the stream leaves their lines out.
DISORDER = "1 day"
STRETCH = 1000
LINE_SCHEMA = T.StructType([T.StructField("file_id", T.LongType(), True), T.StructField("line_no", T.IntegerType(), True),
                            T.StructField("id", T.LongType(), True), *business_fields()])
_VALUES = T.StructType(LINE_SCHEMA.fields[1:])


def pass_once(lines: DataFrame, hold_hours: int = HOLD_HOURS) -> DataFrame:
    """Streamed ``lines`` (``file_id``, ``file_name``, ``arrived_at`` and the conformed columns) without copies of a line that
    passed in the same delivery or in one that arrived at most ``hold_hours`` earlier. A copy that comes later
    passes again. Within one batch deliveries count in order of ``arrived_at``, then ``file_id``.

    Copies share their file name and line number, so the state is kept for stretches of ``STRETCH`` lines of a file
    name, not for single lines."""
    hold = hold_hours * 3_600_000_000

    def decide(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        passed = {}
        if state.exists:
            digests, times = state.get
            passed = {bytes(digests[32 * i:32 * i + 32]): t for i, t in enumerate(np.frombuffer(bytes(times), np.int64).tolist())}
        if not state.hasTimedOut:
            copies = pd.concat(list(batches)).sort_values(["arrived", "file_id"])
            keep = []
            for place, (digest, arrived) in enumerate(zip(copies["digest"], copies["arrived"].tolist())):
                last = passed.get(digest)
                if last is None or arrived > last + hold:
                    keep.append(place)
                    passed[digest] = arrived
            yield copies.iloc[keep][["file_id", "line"]]
        now = state.getCurrentWatermarkMs()
        passed = {d: t for d, t in passed.items() if (t + hold) // 1000 + 1 > now}
        if passed:
            state.update((b"".join(passed), np.array(list(passed.values()), np.int64).tobytes()))
            state.setTimeoutTimestamp((min(passed.values()) + hold) // 1000 + 1)
        elif state.exists:
            state.remove()

    line = F.to_json(F.struct(*_VALUES.fieldNames()))
    keyed = lines.withWatermark("arrived_at", DISORDER).select(
        "file_name", F.floor(F.col("line_no") / STRETCH).alias("stretch"), F.unhex(F.sha2(line.cast("binary"), 256)).alias("digest"), "arrived_at",
        F.unix_micros("arrived_at").alias("arrived"), "file_id", line.alias("line"))
    passed = keyed.groupBy("file_name", "stretch").applyInPandasWithState(
        decide, "file_id long, line string", "digests binary, times binary", "append", GroupStateTimeout.EventTimeTimeout)
    return passed.select("file_id", F.from_json("line", _VALUES).alias("line")).select("file_id", "line.*")


def redelivery_stream(spark: SparkSession, landing: str, deliveries: DataFrame, output: str, checkpoint_location: str,
                      per_trigger: int | None = None, available_now: bool = True) -> None:
    """Append the conformed lines of landed deliveries to ``output``, each line once (see ``pass_once``). A restarted
    stream goes on after its last finished batch; the output's own log keeps a batch from being added twice."""
    accepted = deliveries.where(feed_src.is_accepted(F.col("headers"))).select("file_id", "file_name", "arrived_at")
    lines = delivery_stream(spark, landing, per_trigger).join(accepted, "file_id").select(
        "file_id", "file_name", "arrived_at", "line_no", "id", *feed_src.conformed_cells())
    writer = pass_once(lines).writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint_location)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()


def read_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines passed on so far."""
    return read_or_empty(spark, output, LINE_SCHEMA)
