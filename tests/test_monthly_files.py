"""Published monthly files: the month comes from the name, and unfit files are refused."""

from pyspark.sql import functions as F

from cabflow.model import TRIP_COLUMNS
from cabflow.plans import batch_jobs
from cabflow.plans.layout import Lakehouse
from cabflow.sources.tables import read_layer

from .trips import trip, trip_frame


def test_files_load_by_name_and_unfit_ones_leave_their_month(spark, workdir):
    lake, rows = Lakehouse(f"{workdir}/lake"), trip_frame(spark, [trip(), trip()]).select(*TRIP_COLUMNS)

    def deliver(folder: str, month: str, df) -> None:
        df.write.parquet(f"{workdir}/{folder}/yellow_tripdata_{month}.parquet")

    for month in ("2026-01", "2026-02", "2026-03"):
        deliver("first", month, rows)
    deliver("second", "2026-01", rows.limit(1))
    deliver("second", "2026-02", rows.withColumn("extra_column", F.lit(1)))
    deliver("second", "2026-03", rows.where("false"))

    assert batch_jobs.ingest_monthly_files(spark, f"{workdir}/first", lake) == {"2026-01": 2, "2026-02": 2, "2026-03": 2}
    for _ in range(2):
        assert batch_jobs.ingest_monthly_files(spark, f"{workdir}/second", lake) == {"2026-01": 1, "2026-02": None, "2026-03": None}
    loaded = {r[0]: r[1] for r in read_layer(spark, lake.bronze).groupBy("source_month").count().collect()}
    assert loaded == {"2026-01": 1, "2026-02": 2, "2026-03": 2}
