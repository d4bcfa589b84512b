"""Each report that has reference SQL returns the same rows as DuckDB over the same tables.

Runs on the smallest scale folder and on the odd tables (nulls, NaNs, repeated rows
and keys). A job whose drop-rate gate fails on the data must stop with an error
instead of returning rows.
"""

import os

import pytest

from cabflow.plans import reports, stream_reports
from cabflow.plans.reference_sql import cleaning_ctes, reference_sql

from .frames import assert_same_rows, duck_rows, duckdb_views

SQL = reference_sql()
MODULES = (reports, stream_reports)


def _query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None


# Reports whose input is first staged from the tables (a CSV copy of the zones, replayed
# message batches) take a prepared input, so their entry points are tested elsewhere.
STAGED_INPUT = {"scan_zone_csv", "stream_late_data", "stream_net_flow_resume",
                "stream_checkpoint_resume"}
NAMES = sorted(n for n in SQL if n not in STAGED_INPUT and _query(n) is not None)

# Months each job cleans behind the drop-rate gate before it can return rows.
CLEANED_MONTHS = {
    "job_clean_month": ["2026-01"],
    "job_aggregate_month": ["2026-01"],
    "job_publish_month": ["2026-01"],
    "scan_silver_month": ["2026-01", "2026-02", "2026-03"],
    "scan_gold_month": ["2026-01", "2026-02", "2026-03"],
}


def _gate_fails(con, month: str, limit_pct: float = 10.0) -> bool:
    month_count, kept = con.sql(
        f"WITH {cleaning_ctes(month)} SELECT (SELECT COUNT(*) FROM month_rows), (SELECT COUNT(*) FROM silver)"
    ).fetchall()[0]
    return month_count == 0 or 100.0 * (month_count - kept) / month_count > limit_pct


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    con = duckdb_views(path)
    query = _query(name)
    if any(_gate_fails(con, m) for m in CLEANED_MONTHS.get(name, [])):
        with pytest.raises(ValueError):
            query(spark, path).collect()
        return
    cols, expected = duck_rows(con, SQL[name])
    if "passed" in cols and any(r[cols.index("passed")] is False for r in expected):
        with pytest.raises(ValueError):
            query(spark, path).collect()
        return
    assert_same_rows(query(spark, path), con, SQL[name])
