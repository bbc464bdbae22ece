"""What a running stream's watermark did, batch by batch.

Structured Streaming reports per micro-batch the event-time watermark and, per
stateful operator, how many input rows arrived behind it and were dropped.  A query
itself remembers only its latest reports, so a listener records each one as it happens.
"""

from __future__ import annotations

from datetime import datetime, timezone
from threading import Condition

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from roadtime.streaming.jobs import ORIGIN_S

PROGRESS_SCHEMA = ("batch_id long, input_rows long, watermark_s long, rows_dropped_by_watermark long, "
                   "state_rows long")


def _seconds(iso: str | None, origin_s: int) -> int | None:
    if not iso or iso.startswith("1970-01-01T00:00:00"):
        return None  # no watermark yet
    stamp = datetime.strptime(iso, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)
    return int(stamp.timestamp()) - origin_s


class ProgressLog(StreamingQueryListener):
    """The progress of every micro-batch of the queries that run while it is attached to ``spark.streams``."""

    def __init__(self, origin_s: int = ORIGIN_S):
        self.origin_s, self.rows, self.ended, self.changed = origin_s, {}, set(), Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        ops = p.stateOperators or []
        row = (p.batchId, p.numInputRows, _seconds(p.eventTime.get("watermark"), self.origin_s),
               sum(op.numRowsDroppedByWatermark for op in ops), sum(op.numRowsTotal for op in ops))
        self.rows.setdefault(str(p.runId), []).append(row)

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.ended.add(str(event.runId))
            self.changed.notify_all()

    def table(self, spark: SparkSession, queries: list[StreamingQuery], timeout_s: float = 60) -> DataFrame:
        """One row per micro-batch of the given finished queries (runs of one checkpoint, in order).

        ``watermark_s`` is in payload seconds; ``rows_dropped_by_watermark`` and
        ``state_rows`` add up over the query's stateful operators.
        """
        runs = [str(q.runId) for q in queries]
        with self.changed:
            if not self.changed.wait_for(lambda: self.ended.issuperset(runs), timeout_s):
                raise TimeoutError("a query has not ended, or ran before the log was attached")
        return spark.createDataFrame([row for run in runs for row in self.rows.get(run, [])], PROGRESS_SCHEMA)
