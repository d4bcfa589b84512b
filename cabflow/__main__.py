"""Command line for the monthly batch jobs.

    python -m cabflow ingest    --raw RAW --lake LAKE --year-month 2026-01
    python -m cabflow clean     --lake LAKE --year-month 2026-01
    python -m cabflow aggregate --lake LAKE --zones ZONES --year-month 2026-01
    python -m cabflow publish   --lake LAKE --year-month 2026-01
    python -m cabflow backfill  --raw RAW --zones ZONES --lake LAKE --first 2026-01 --last 2026-03
    python -m cabflow resume    --raw FOLDER --zones ZONES --lake LAKE --first 2026-01 --last 2026-03
    python -m cabflow stream    --raw TOPIC --lake LAKE
    python -m cabflow profile   --lake LAKE

RAW is the trip-record Parquet data set (with its source_month column), ZONES the zone
dimension as Parquet or CSV, LAKE the root folder of the bronze, silver, gold and
serving layers on shared storage. FOLDER holds published monthly files: `resume` does the stages that
earlier runs left open. TOPIC matches the landed files of the trip topic: `stream` runs until it is
stopped or a stream fails. Run it through spark-submit on a cluster; a failed
gate exits with status 2 and leaves the layer it guards unchanged.
"""

from __future__ import annotations

import argparse
import json
import sys

from cabflow.config import build_session
from cabflow.operators.gates import GateError
from cabflow.plans import batch_jobs
from cabflow.plans.backfill_journal import read_journal, resume_backfill
from cabflow.plans.layout import Lakehouse
from cabflow.sources.tables import read_zone_csv, read_zones
from cabflow.sources.topics import read_topic_stream
from cabflow.streaming.live_flow import run_live_flow


def _zones(spark, path: str):
    return read_zone_csv(spark, path) if path.lower().endswith(".csv") else read_zones(spark, path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cabflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["ingest", "clean", "aggregate", "publish", "backfill", "resume", "stream", "profile"])
    parser.add_argument("--lake", required=True)
    parser.add_argument("--raw")
    parser.add_argument("--zones")
    parser.add_argument("--year-month")
    parser.add_argument("--first")
    parser.add_argument("--last")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session("cabflow-" + args.job, args.master)
    lake = Lakehouse(args.lake)
    try:
        if args.job == "ingest":
            result = {"bronze_rows": batch_jobs.ingest_month(spark, args.raw, lake, args.year_month)}
        elif args.job == "clean":
            res = batch_jobs.clean_month(spark, lake, args.year_month)
            result = {"silver_rows": res.silver_count, "quarantined": res.quarantine_count, "drop_pct": res.drop_pct}
        elif args.job == "aggregate":
            result = batch_jobs.aggregate_month(spark, lake, _zones(spark, args.zones), args.year_month)
        elif args.job == "publish":
            result = batch_jobs.publish_month(spark, lake, args.year_month)
        elif args.job == "backfill":
            result = batch_jobs.backfill_months(spark, args.raw, args.zones, lake, args.first, args.last)
        elif args.job == "resume":
            run = resume_backfill(spark, args.raw, args.zones, lake, args.first, args.last)
            result = [r.asDict() for r in read_journal(spark, lake).where(f"run_no = {run}").collect()]
        elif args.job == "stream":
            run_live_flow(spark, read_topic_stream(spark, args.raw), lake)
            result = {}
        else:
            result = batch_jobs.profile_bronze(spark, lake).first().asDict()
    except GateError as exc:
        print(f"gate failed: {exc}", file=sys.stderr)
        return 2
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
