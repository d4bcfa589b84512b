"""Starting and finishing streaming queries.

A trigger is given as a dict in the shape of `DataStreamWriter.trigger` keywords:
`{"processingTime": "10 seconds"}` for a long-running query, `{"availableNow": True}`
to consume everything present and stop. Each query keeps its own checkpoint folder,
which holds its source offsets, its state and its sink's commit log, so a restarted
query resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Interval of a long-running query's micro-batches.
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
AVAILABLE_NOW = {"availableNow": True}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


@contextmanager
def state_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Queries first started inside keep their state in `count` partitions (None: as the session's shuffles)."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, str(count or before))
        yield
    finally:
        spark.conf.set(name, before)


def finish(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended. When one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [q for q in running if not q.awaitTermination(1)]
    finally:
        for q in running:
            q.stop()
