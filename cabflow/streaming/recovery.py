"""Second chance for dead letters: trips that can be repaired join streaming bronze, the others stay aside.

Both queries read the dead-letter folder as a stream with checkpoints of their own, so each letter is tried once and a
later run takes up new letters only. A streaming file sink owns its folder; recovered trips therefore land in a
folder beside the one of the trip ingest, and readers of streaming bronze take both. Nothing goes back to the
trip topic, whose net flow has counted these messages already.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabflow.model import PICKUP_DATE, TRIP_COLUMNS
from cabflow.operators.repairs import repair_trip_messages
from cabflow.streaming.runner import with_trigger


def start_recovery(spark: SparkSession, dead_letter_path: str, recovered_path: str, remaining_path: str, checkpoint_root: str,
                   trigger: dict | None = None) -> list[StreamingQuery]:
    """Land repaired trips by pickup date in `recovered_path`, and the text of all other letters in `remaining_path`."""
    letters, root = spark.readStream.schema("value string").parquet(dead_letter_path), checkpoint_root.rstrip("/")
    tried = repair_trip_messages(letters)
    recovered = tried.where("is_recovered").select(*TRIP_COLUMNS, PICKUP_DATE).writeStream.partitionBy(PICKUP_DATE)
    remaining = tried.where("NOT is_recovered").select("value").writeStream
    return [
        with_trigger(writer.format("parquet").option("path", path).option("checkpointLocation", f"{root}/{name}"), trigger).start()
        for name, writer, path in (("recovered", recovered, recovered_path), ("remaining", remaining, remaining_path))
    ]
