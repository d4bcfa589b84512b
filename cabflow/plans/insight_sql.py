"""Reference SQL for DuckDB of the reports in `insights`."""

from __future__ import annotations

from cabflow.plans.reference_sql import DATED, FILLED_COLUMNS, RECORD_EVENTS, REQUIRED, TRIP_COLUMNS, VALID, flow_fields, net_flow

EVENT_LATENESS = f"""
WITH m AS (
  SELECT *, greatest(epoch_us(pickup_time), epoch_us(dropoff_time)) AS latest FROM ({flow_fields(", msg_time, topic")})
), seen AS (
  SELECT *, max(latest) OVER (ORDER BY msg_time, topic, msg_partition, msg_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM m
), events AS (
  SELECT 'pickup' AS event_kind, epoch_us(pickup_time) AS t, before FROM seen WHERE pickup_time IS NOT NULL
  UNION ALL SELECT 'dropoff', epoch_us(dropoff_time), before FROM seen WHERE dropoff_time IS NOT NULL
)
SELECT event_kind, CAST(greatest(coalesce(before - t, 0), 0) // 60000000 AS BIGINT) AS minutes_late, COUNT(*) AS event_count
FROM events GROUP BY 1, 2
"""

SHORTAGE_SPELLS = f"""
WITH w AS (SELECT *, epoch_us(window_start) // 900000000 AS n FROM ({net_flow(RECORD_EVENTS, 15, 15)}) WHERE taxi_net_flow < 0),
starts AS (SELECT *, CASE WHEN lag(n) OVER (PARTITION BY zone_id ORDER BY n) = n - 1 THEN 0 ELSE 1 END AS is_first FROM w),
spells AS (SELECT *, sum(is_first) OVER (PARTITION BY zone_id ORDER BY n) AS spell FROM starts)
SELECT zone_id, min(window_start) AS spell_start, max(window_end) AS spell_end, COUNT(*) AS window_count,
       CAST(-sum(taxi_net_flow) AS BIGINT) AS cars_lost
FROM spells GROUP BY zone_id, spell
"""

ALL_MONTHS = f"""
month_rows AS (SELECT * FROM ({DATED}) WHERE strftime(pickup_date, '%Y-%m') = source_month),
deduped AS (SELECT DISTINCT * FROM month_rows),
filled AS (SELECT * FROM (SELECT {FILLED_COLUMNS}, source_month FROM deduped) WHERE {REQUIRED} AND {VALID})
"""

IMPUTATION_IMPACT = f"""
WITH {ALL_MONTHS},
unfilled AS (SELECT * FROM deduped WHERE {REQUIRED} AND {VALID} AND NOT isnan(tip_amount) AND NOT isnan(trip_distance)),
counts AS (
  SELECT m AS year_month,
    (SELECT COUNT(*) FROM month_rows WHERE source_month = m) AS month_count,
    (SELECT COUNT(*) FROM month_rows WHERE source_month = m AND passenger_count IS NULL) AS null_passengers,
    (SELECT COUNT(*) FROM month_rows WHERE source_month = m AND passenger_count = 0) AS zero_passengers,
    (SELECT COUNT(*) FROM filled WHERE source_month = m) AS filled_rows,
    (SELECT COUNT(*) FROM unfilled WHERE source_month = m) AS unfilled_rows
  FROM (SELECT DISTINCT source_month AS m FROM trip_records)
)
SELECT *, CAST(100 * (month_count - filled_rows) AS DOUBLE) / nullif(month_count, 0) AS filled_drop_pct,
       CAST(100 * (month_count - unfilled_rows) AS DOUBLE) / nullif(month_count, 0) AS unfilled_drop_pct FROM counts
"""

ZONE_PAIR_TRIPS = f"""
WITH {ALL_MONTHS},
timed AS (SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000 AS minutes FROM filled)
SELECT PULocationID, DOLocationID, COUNT(*) AS trip_count, median(minutes) AS median_minutes,
       quantile_disc(minutes, 0.9) AS slow_minutes, median(total_amount) AS median_total
FROM timed GROUP BY PULocationID, DOLocationID
"""


def _column_drift(column: str) -> str:
    present = f"{column} IS NOT NULL" if column == "store_and_fwd_flag" else f"{column} IS NOT NULL AND NOT isnan(CAST({column} AS DOUBLE))"
    return f"""
SELECT c.m AS source_month, '{column}' AS column_name,
  (SELECT 100.0 * COUNT(*) FILTER (WHERE NOT ({present})) / COUNT(*) FROM trip_records WHERE source_month = c.m)::DOUBLE AS missing_pct,
  (SELECT max(abs(now_share - before_share)) FROM (
     SELECT (sum(COUNT(*) FILTER (WHERE source_month = c.m)) OVER (ORDER BY v))::DOUBLE
              / nullif((SELECT COUNT(*) FROM trip_records WHERE source_month = c.m AND {present}), 0) AS now_share,
            (sum(COUNT(*) FILTER (WHERE source_month = c.p)) OVER (ORDER BY v))::DOUBLE
              / nullif((SELECT COUNT(*) FROM trip_records WHERE source_month = c.p AND {present}), 0) AS before_share
     FROM (SELECT source_month, {column} AS v FROM trip_records WHERE {present} AND source_month IN (c.m, c.p)) GROUP BY v)) AS drift
FROM (SELECT m, lag(m) OVER (ORDER BY m) AS p FROM (SELECT DISTINCT source_month AS m FROM trip_records)) c"""


DELIVERY_DRIFT = " UNION ALL ".join(_column_drift(c.strip()) for c in TRIP_COLUMNS.split(",") if "datetime" not in c)

INSIGHT_SQL = {
}
