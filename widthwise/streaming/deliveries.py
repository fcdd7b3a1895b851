"""Watch batch files arriving piece by piece, and report those that stop before they are complete.

Each batch has a small state: the pieces it has had and when the last new one
came. A timer runs from every new piece. If it ends before the next one comes,
the batch is reported while the stream goes on. Time is that of the arrivals,
so a replay reports the same batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

PATIENCE = timedelta(hours=24)
# A batch stays in the state after it is complete or reported, as a repeated piece would otherwise begin it anew.
STATE = "pieces int, had array<int>, last long, closed boolean"


def _watcher(patience_us: int):
    def watch(key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pieces, had, last, closed = state.get if state.exists else (None, [], None, False)
        had, overdue = set(had), []
        if state.hasTimedOut:
            overdue, closed = [(key[0], last, pieces - len(had))], True
        else:
            # Only a micro-batch's pieces of one batch are sorted here.
            rows = pd.concat(arrivals).sort_values(["at", "delivery_id"])
            for piece, announced, at in zip(rows["piece"], rows["pieces"], rows["at"]):
                pieces = int(announced) if pieces is None else pieces
                if closed or piece in had:
                    continue
                if last is not None and at - last > patience_us:
                    overdue, closed = [(key[0], last, pieces - len(had))], True
                    continue
                had.add(int(piece))
                last, closed = int(at), len(had) >= pieces
        state.update((pieces, [] if closed else sorted(had), last, closed))
        if not closed:
            state.setTimeoutTimestamp((last + patience_us) // 1000 - 1)
        yield pd.DataFrame(overdue, columns=["batch_id", "last", "missing"])

    return watch


def overdue_batches(deliveries: DataFrame, patience: timedelta = PATIENCE) -> DataFrame:
    """Batches whose next new piece doesn't come within ``patience``: batch_id, last_arrival, missing.

    deliveries: a stream in order of arrived_at, with delivery_id, batch_id,
    piece and pieces. A repeated piece changes nothing. missing is the number of
    pieces that had not come by then. Each batch is reported once.
    """
    arrived = F.col("arrived_at").cast("timestamp")
    # Rows as old as the newest one before them aren't late, so time stands a millisecond behind.
    timed = deliveries.withColumn("arrived_at", arrived).withWatermark("arrived_at", "1 millisecond")
    rows = timed.select("delivery_id", "batch_id", "piece", "pieces", F.unix_micros("arrived_at").alias("at"), "arrived_at")
    found = rows.groupBy("batch_id").applyInPandasWithState(
        _watcher(int(patience / timedelta(microseconds=1))), "batch_id long, last long, missing int", STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    return found.select("batch_id", F.timestamp_micros("last").alias("last_arrival"), "missing")


def start_overdue_stream(deliveries: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Append overdue batches to the table at ``table`` as they are found. ``checkpoint`` keeps the progress."""
    writer = (overdue_batches(deliveries).writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
