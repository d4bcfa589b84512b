"""Reference SQL for DuckDB: what each report returns, stated independently of Spark.

The statements run over views named after the tables (`trip_records`, `taxi_zones`,
`trip_messages`, `flow_updates`) and serve as the expected results in the tests.
They are written from the definitions of the reports: months, cleaning rules, money in
exact cents, epoch-aligned windows and watermark lateness, not from the Spark plans.
Reports without a fixed result (seeded samples, free number formatting) have none.
"""

from __future__ import annotations

# --- shared fragments ---------------------------------------------------------------------

# UTC calendar date and 'YYYY-MM' of a stored timestamp.
UTC_DATE = "CAST(timezone('UTC', {ts}) AS DATE)"
TRIP_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee"
)
RAW_COLUMNS = TRIP_COLUMNS + ", source_month"
LAYER_COLUMNS = RAW_COLUMNS + ", pickup_date"

DATED = f"SELECT {RAW_COLUMNS}, {UTC_DATE.format(ts='tpep_pickup_datetime')} AS pickup_date FROM trip_records"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


# Default values of the nine optional columns.
FILLED_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, COALESCE(passenger_count, 1) AS passenger_count, "
    "trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
    f"CASE WHEN {_missing('extra')} THEN 0.0 ELSE extra END AS extra, "
    f"CASE WHEN {_missing('mta_tax')} THEN 0.5 ELSE mta_tax END AS mta_tax, "
    f"CASE WHEN {_missing('tip_amount')} THEN 0.0 ELSE tip_amount END AS tip_amount, "
    f"CASE WHEN {_missing('tolls_amount')} THEN 0.0 ELSE tolls_amount END AS tolls_amount, "
    f"CASE WHEN {_missing('improvement_surcharge')} THEN 1.0 ELSE improvement_surcharge END AS improvement_surcharge, "
    "total_amount, "
    f"CASE WHEN {_missing('congestion_surcharge')} THEN 0.0 ELSE congestion_surcharge END AS congestion_surcharge, "
    f"CASE WHEN {_missing('Airport_fee')} THEN 0.0 ELSE Airport_fee END AS Airport_fee, "
    f"CASE WHEN {_missing('cbd_congestion_fee')} THEN 0.0 ELSE cbd_congestion_fee END AS cbd_congestion_fee"
)

REQUIRED = "(tpep_pickup_datetime IS NOT NULL AND NOT " + _missing("fare_amount") + " AND NOT " + \
    _missing("total_amount") + ")"
VALID = (
    "(tpep_dropoff_datetime > tpep_pickup_datetime AND passenger_count > 0 AND trip_distance > 0 "
    "AND trip_distance <= 100 AND PULocationID BETWEEN 1 AND 263 AND DOLocationID BETWEEN 1 AND 263 "
    "AND fare_amount >= 0 AND tip_amount >= 0 AND total_amount >= 0)"
)


def _next_month(month: str) -> str:
    y, m = int(month[:4]), int(month[5:7])
    return f"{y + 1:04d}-01" if m == 12 else f"{y:04d}-{m + 1:02d}"


def cleaning_ctes(month: str) -> str:
    """CTEs month_source, month_rows, deduped, filled, complete and silver of one month."""
    lo, hi = f"{month}-01", f"{_next_month(month)}-01"
    return (
        f"month_source AS (SELECT * FROM ({DATED}) WHERE source_month = '{month}'), "
        f"month_rows AS (SELECT * FROM month_source WHERE pickup_date >= DATE '{lo}' AND pickup_date < DATE '{hi}'), "
        "deduped AS (SELECT DISTINCT * FROM month_rows), "
        f"filled AS (SELECT {FILLED_COLUMNS}, source_month, pickup_date FROM deduped), "
        f"complete AS (SELECT * FROM filled WHERE {REQUIRED}), "
        f"silver AS (SELECT * FROM complete WHERE {VALID})"
    )


def _cents(c: str) -> str:
    return f"CAST(round({c} * 100) AS BIGINT)"


def money_sum(c: str) -> str:
    """Sum of whole-cent amounts, in dollars."""
    return f"CAST(SUM({_cents(c)}) AS DOUBLE) / 100"


def money_mean(c: str) -> str:
    """Cent sum over count, rounded half up to the cent, in dollars."""
    s, n = f"SUM({_cents(c)})", f"COUNT({c})"
    return f"CAST(CAST((2 * abs({s}) + {n}) // (2 * {n}) AS BIGINT) * sign({s}) AS DOUBLE) / 100"


ZONES = "(SELECT DISTINCT * FROM taxi_zones)"


def daily(month: str) -> str:
    return (
        f"WITH {cleaning_ctes(month)} SELECT pickup_date, COUNT(*) AS trip_count, "
        f"{money_sum('total_amount')} AS total_revenue, {money_mean('total_amount')} AS avg_fare, "
        f"'{month}' AS year_month FROM silver GROUP BY pickup_date"
    )


def hourly(month: str) -> str:
    return (
        f"WITH {cleaning_ctes(month)} SELECT CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour, "
        f"COUNT(*) AS trip_count, {money_mean('fare_amount')} AS avg_fare, {money_mean('tip_amount')} AS avg_tip, "
        f"'{month}' AS year_month FROM silver GROUP BY 1"
    )


def location(month: str) -> str:
    return (
        f"WITH {cleaning_ctes(month)}, per_zone AS (SELECT PULocationID, COUNT(*) AS trip_count, "
        f"{money_mean('fare_amount')} AS avg_fare, {money_mean('tip_amount')} AS avg_tip FROM silver "
        "GROUP BY PULocationID) "
        "SELECT p.PULocationID, z.Zone AS pickup_zone_name, z.Borough AS pickup_borough, p.trip_count, p.avg_fare, "
        f"p.avg_tip, '{month}' AS year_month FROM per_zone p LEFT JOIN {ZONES} z ON p.PULocationID = z.LocationID"
    )


def borough(month: str) -> str:
    return (
        f"WITH {cleaning_ctes(month)}, named AS (SELECT s.*, z.Borough FROM silver s LEFT JOIN {ZONES} z "
        "ON s.PULocationID = z.LocationID) "
        f"SELECT Borough, COUNT(*) AS trip_count, {money_mean('fare_amount')} AS avg_fare, "
        f"{money_mean('total_amount')} AS avg_total, '{month}' AS year_month FROM named GROUP BY Borough"
    )


def ranked_locations(month: str) -> str:
    return (
        "SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, PULocationID ASC NULLS FIRST, "
        "pickup_zone_name ASC NULLS FIRST, pickup_borough ASC NULLS FIRST) AS INTEGER) AS position, * "
        f"FROM ({location(month)})"
    )


def _silver_select(month: str, columns: str = LAYER_COLUMNS) -> str:
    return f"WITH {cleaning_ctes(month)} SELECT {columns} FROM silver"


# --- trip messages ------------------------------------------------------------------------

# Message text with bare NaN and infinity tokens nulled, so DuckDB's strict JSON reader
# accepts the object; the four flow fields are never numbers of that kind.
MESSAGE_TEXT = r"regexp_replace(decode(value), '(:\s*)-?(NaN|Infinity)', '\1null', 'g')"


def _time_text(t: str) -> str:
    """Timestamp from 'yyyy-MM-dd HH:mm:ss' or ISO-8601 text with T and optional Z, as UTC."""
    plain = rf"regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')"
    iso = rf"regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?Z?')"
    return (f"CASE WHEN {plain} OR {iso} THEN timezone('UTC', TRY_CAST(rtrim(replace({t}, 'T', ' '), 'Z') "
            "AS TIMESTAMP)) END")


def _json_text(doc: str, field: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{field}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{field}') END"


def _json_int(doc: str, field: str, sql_type: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type({doc}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({doc}, '$.{field}') AS {sql_type}) END")


def flow_fields(carry: str = "") -> str:
    """The two time texts, two zones and two parsed times of each trip message.

    `carry` lists further message columns to keep, with a leading comma.
    """
    return (
        f"WITH docs AS (SELECT msg_partition, msg_offset{carry}, "
        f"CASE WHEN json_valid({MESSAGE_TEXT}) AND json_type({MESSAGE_TEXT}) = 'OBJECT' THEN {MESSAGE_TEXT} END AS doc "
        f"FROM trip_messages), fields AS (SELECT msg_partition, msg_offset{carry}, "
        f"{_json_text('doc', 'tpep_pickup_datetime')} AS tpep_pickup_datetime, "
        f"{_json_text('doc', 'tpep_dropoff_datetime')} AS tpep_dropoff_datetime, "
        f"{_json_int('doc', 'PULocationID')} AS PULocationID, {_json_int('doc', 'DOLocationID')} AS DOLocationID "
        "FROM docs) "
        f"SELECT msg_partition, msg_offset{carry}, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, "
        f"DOLocationID, {_time_text('tpep_pickup_datetime')} AS pickup_time, "
        f"{_time_text('tpep_dropoff_datetime')} AS dropoff_time FROM fields"
    )


FLOW_FIELDS = flow_fields()

MESSAGE_EVENTS = (
    f"SELECT PULocationID AS zone_id, pickup_time AS event_time, -1 AS delta FROM ({FLOW_FIELDS}) "
    "WHERE pickup_time IS NOT NULL UNION ALL "
    f"SELECT DOLocationID AS zone_id, dropoff_time AS event_time, 1 AS delta FROM ({FLOW_FIELDS}) "
    "WHERE dropoff_time IS NOT NULL"
)

RECORD_EVENTS = (
    "SELECT PULocationID AS zone_id, tpep_pickup_datetime AS event_time, -1 AS delta FROM trip_records "
    "WHERE tpep_pickup_datetime IS NOT NULL UNION ALL "
    "SELECT DOLocationID AS zone_id, tpep_dropoff_datetime AS event_time, 1 AS delta FROM trip_records "
    "WHERE tpep_dropoff_datetime IS NOT NULL"
)

MINUTE_US = 60_000_000


def window_contributions(events: str, length_min: int = 15, slide_min: int = 5, extra: str = "") -> str:
    """One row per (event, window containing it): window start in microseconds since the epoch."""
    slide, k = slide_min * MINUTE_US, length_min // slide_min
    parts = [
        f"SELECT zone_id, delta{extra}, (floor(epoch_us(event_time) / {slide}) - {i}) * {slide} AS ws FROM ({events})"
        for i in range(k)
    ]
    return " UNION ALL ".join(parts)


def net_flow(events: str, length_min: int = 15, slide_min: int = 5) -> str:
    length = length_min * MINUTE_US
    return (
        f"SELECT to_timestamp(ws / 1000000) AS window_start, to_timestamp((ws + {length}) / 1000000) AS window_end, "
        f"zone_id, CAST(SUM(delta) AS BIGINT) AS taxi_net_flow FROM ({window_contributions(events, length_min, slide_min)}) "
        "GROUP BY ws, zone_id"
    )


def late_net_flow(batch_of: str, delay_min: int = 45) -> str:
    """Net flow with micro-batches and a watermark that discards contributions to closed windows.

    `batch_of` numbers each message's batch; the watermark before a batch is the greatest
    event time of all earlier batches minus the delay.
    """
    length, delay = 15 * MINUTE_US, delay_min * MINUTE_US
    events = (
        f"WITH f AS (SELECT *, {batch_of} AS batch FROM ({flow_fields(', msg_time')})) "
        "SELECT PULocationID AS zone_id, pickup_time AS event_time, -1 AS delta, batch FROM f WHERE pickup_time IS NOT NULL "
        "UNION ALL SELECT DOLocationID, dropoff_time, 1, batch FROM f WHERE dropoff_time IS NOT NULL"
    )
    return (
        f"WITH ev AS ({events}), "
        "batch_max AS (SELECT batch, max(epoch_us(event_time)) AS m FROM ev GROUP BY batch), "
        f"marks AS (SELECT batch, max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} "
        "AS watermark FROM batch_max), "
        f"contrib AS ({window_contributions('SELECT * FROM ev', extra=', batch')}), "
        "counted AS (SELECT c.* FROM contrib c JOIN marks USING (batch) "
        f"WHERE marks.watermark IS NULL OR c.ws + {length} > marks.watermark) "
        f"SELECT to_timestamp(ws / 1000000) AS window_start, to_timestamp((ws + {length}) / 1000000) AS window_end, "
        "zone_id, CAST(SUM(delta) AS BIGINT) AS taxi_net_flow FROM counted GROUP BY ws, zone_id"
    )


HOUR_BATCH = "floor(epoch_us(msg_time) / 3600000000)"
MEDIAN_BATCH = "CASE WHEN epoch_us(msg_time) <= (SELECT median(epoch_us(msg_time)) FROM trip_messages) THEN 0 ELSE 1 END"

# --- net-flow updates ------------------------------------------------------------------------

UPDATE_FIELDS = (
    "WITH docs AS (SELECT msg_partition, msg_offset, decode(value) AS doc FROM flow_updates "
    "WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT') "
    f"SELECT msg_partition, msg_offset, {_json_text('doc', 'window_start')} AS window_start, "
    f"{_json_text('doc', 'window_end')} AS window_end, {_json_int('doc', 'zone_id')} AS zone_id, "
    f"{_json_int('doc', 'taxi_net_flow', 'BIGINT')} AS taxi_net_flow FROM docs"
)

UPDATE_TIMES = (
    f"SELECT msg_partition, msg_offset, {_time_text('window_start')} AS window_start, "
    f"{_time_text('window_end')} AS window_end, zone_id, taxi_net_flow FROM ({UPDATE_FIELDS})"
)

LATEST = (
    "SELECT window_start, window_end, zone_id, taxi_net_flow, msg_offset AS version FROM ("
    "SELECT *, row_number() OVER (PARTITION BY window_start, zone_id ORDER BY msg_offset DESC, msg_partition DESC) AS rn "
    f"FROM ({UPDATE_TIMES}) WHERE window_start IS NOT NULL AND window_end IS NOT NULL) WHERE rn = 1"
)

NAMED = (
    "SELECT l.window_start, l.window_end, l.zone_id, z.Zone AS zone_name, z.Borough AS borough, l.taxi_net_flow "
    f"FROM ({LATEST}) l LEFT JOIN {ZONES} z ON l.zone_id = z.LocationID"
)

# --- assembled statements --------------------------------------------------------------------

MONTHS = ("2026-01", "2026-02", "2026-03")
SERVING = {"daily_summary": "daily_summary", "hourly_summary": "hourly_summary",
           "location_summary": "pickup_location_summary", "borough_summary": "borough_summary"}


def _database_columns(*own: str) -> str:
    """A serving table's columns among those of all four, the others null."""
    types = {"pickup_date": "DATE", "pickup_hour": "INTEGER", "PULocationID": "INTEGER", "pickup_zone_name": "VARCHAR",
             "pickup_borough": "VARCHAR", "Borough": "VARCHAR", "trip_count": "BIGINT", "total_revenue": "DOUBLE",
             "avg_fare": "DOUBLE", "avg_tip": "DOUBLE", "avg_total": "DOUBLE"}
    return ", ".join(f"{c} AS {c}" if c in own else f"CAST(NULL AS {t}) AS {c}" for c, t in types.items())


DATABASE_COLUMNS = {
    "daily_summary": _database_columns("pickup_date", "trip_count", "total_revenue", "avg_fare"),
    "hourly_summary": _database_columns("pickup_hour", "trip_count", "avg_fare", "avg_tip"),
    "location_summary": _database_columns("PULocationID", "pickup_zone_name", "pickup_borough", "trip_count", "avg_fare", "avg_tip"),
    "borough_summary": _database_columns("Borough", "trip_count", "avg_fare", "avg_total"),
}


def _summary(table: str, month: str) -> str:
    return {"daily_summary": daily, "hourly_summary": hourly, "location_summary": location,
            "borough_summary": borough}[table](month)


def _table_counts(month: str, names: dict[str, str], with_total: bool) -> str:
    total = ", CAST(SUM(trip_count) AS BIGINT) AS trip_total" if with_total else ""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{month}' AS year_month, COUNT(*) AS row_count{total} "
        f"FROM ({_summary(table, month)})"
        for table, name in names.items()
    )


def _backfill(limit_pct: float = 10.0) -> str:
    """Per-month run report; a month whose clean gate fails stops the range there."""
    rows = []
    for i, m in enumerate(MONTHS):
        rows.append(
            f"SELECT {i} AS seq, '{m}' AS year_month, "
            f"(SELECT COUNT(*) FROM trip_records WHERE source_month = '{m}') AS raw_rows, "
            f"(SELECT COUNT(*) FROM ({_silver_select(m)})) AS kept_rows, "
            f"(WITH {cleaning_ctes(m)} SELECT CASE WHEN (SELECT COUNT(*) FROM month_rows) > 0 THEN "
            "100.0 * ((SELECT COUNT(*) FROM month_rows) - (SELECT COUNT(*) FROM silver)) "
            "/ (SELECT COUNT(*) FROM month_rows) END) AS pct"
        )
    gated = (f"SELECT *, pct IS NULL OR pct > {limit_pct} AS failed FROM ({' UNION ALL '.join(rows)})")
    ranked = ("SELECT *, COALESCE(SUM(CASE WHEN failed THEN 1 ELSE 0 END) OVER (ORDER BY seq ROWS BETWEEN "
              f"UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failed_before FROM ({gated})")
    return ("SELECT year_month, raw_rows, CASE WHEN failed THEN 0 ELSE kept_rows END AS silver_rows, "
            "CAST(pct AS DOUBLE) AS drop_pct, CASE WHEN failed THEN 'failed' ELSE 'ok' END AS status, "
            "CASE WHEN failed THEN 'clean' END AS failed_stage "
            f"FROM ({ranked}) WHERE failed_before = 0")


def _audit(month: str) -> str:
    steps = [("month_filter", "month_source", "month_rows"), ("dedup", "month_rows", "deduped"),
             ("required_fields", "deduped", "complete"), ("validity", "complete", "silver")]
    parts = " UNION ALL ".join(
        f"SELECT '{s}' AS step, (SELECT COUNT(*) FROM {a}) AS rows_in, (SELECT COUNT(*) FROM {b}) AS rows_out"
        for s, a, b in steps
    )
    return f"WITH {cleaning_ctes(month)} SELECT step, rows_in, rows_out, rows_in - rows_out AS removed FROM ({parts})"


def _quarantine(month: str) -> str:
    reason = (
        f"CASE WHEN NOT {REQUIRED} THEN 'missing_required' "
        "WHEN tpep_dropoff_datetime IS NULL OR NOT (tpep_dropoff_datetime > tpep_pickup_datetime) "
        "THEN 'dropoff_not_after_pickup' "
        "WHEN passenger_count IS NULL OR NOT (passenger_count > 0) THEN 'passengers' "
        "WHEN trip_distance IS NULL OR NOT (trip_distance > 0 AND trip_distance <= 100) THEN 'distance' "
        "WHEN PULocationID IS NULL OR NOT (PULocationID BETWEEN 1 AND 263) THEN 'pickup_zone' "
        "WHEN DOLocationID IS NULL OR NOT (DOLocationID BETWEEN 1 AND 263) THEN 'dropoff_zone' "
        "WHEN NOT (fare_amount >= 0) THEN 'negative_fare' WHEN NOT (tip_amount >= 0) THEN 'negative_tip' "
        "WHEN NOT (total_amount >= 0) THEN 'negative_total' END"
    )
    return (f"WITH {cleaning_ctes(month)} SELECT * FROM (SELECT {LAYER_COLUMNS}, {reason} AS reason FROM filled) "
            "WHERE reason IS NOT NULL")


def _profile(columns: str) -> str:
    spread = ("CAST(COUNT(DISTINCT pickup_date) + MAX(CASE WHEN pickup_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) "
              "AS distinct_dates, MIN(pickup_date) AS earliest, MAX(pickup_date) AS latest")
    nulls = ("COUNT(*) FILTER (WHERE pickup_date IS NULL) AS null_pickup_date, "
             "COUNT(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers, "
             "COUNT(*) FILTER (WHERE RatecodeID IS NULL) AS null_ratecode")
    parts = {"spread": spread, "nulls": nulls, "total": "COUNT(*) AS total_rows"}
    return f"SELECT {', '.join(parts[c] for c in columns.split())} FROM ({DATED})"


def _union(statements) -> str:
    return " UNION ALL ".join(f"SELECT * FROM ({q})" for q in statements)


def _time_slice(month: str = "2026-03", day: int = 15, start: int = 8, end: int = 11) -> str:
    utc = "timezone('UTC', tpep_pickup_datetime)"
    return (
        f"SELECT {RAW_COLUMNS} FROM trip_records WHERE strftime({utc}, '%Y-%m') = '{month}' "
        f"AND day({utc}) = {day} AND hour({utc}) >= {start} AND hour({utc}) < {end}"
    )


def reference_sql() -> dict[str, str]:
    """Reference statement per report name."""
    earliest_order = ", ".join(
        f"{c} ASC NULLS FIRST" for c in ("tpep_pickup_datetime", "PULocationID", "DOLocationID", "passenger_count",
                                         "RatecodeID", "fare_amount", "pickup_date"))
    date_partitions = (
        f"WITH d AS ({DATED}), a AS (SELECT * FROM d WHERE source_month IN ('2026-01', '2026-02')), "
        "b AS (SELECT * FROM d WHERE source_month = '2026-03') "
        f"SELECT {LAYER_COLUMNS} FROM b UNION ALL SELECT {LAYER_COLUMNS} FROM a WHERE NOT EXISTS "
        "(SELECT 1 FROM b WHERE b.pickup_date IS NOT DISTINCT FROM a.pickup_date)"
    )
    sql = {
        "derive_pickup_date": DATED,
        "scan_layer": DATED,
        "job_ingest_month": f"SELECT * FROM ({DATED}) WHERE source_month = '2026-01'",
        "scan_raw_month": f"SELECT {RAW_COLUMNS} FROM trip_records WHERE source_month = '2026-02'",
        "filter_month": f"SELECT * FROM ({DATED}) WHERE pickup_date >= DATE '2026-01-01' AND pickup_date < DATE '2026-02-01'",
        "dedup_exact": f"SELECT DISTINCT {RAW_COLUMNS} FROM trip_records",
        "fill_defaults": f"SELECT {FILLED_COLUMNS}, source_month FROM trip_records",
        "require_fields": f"SELECT {RAW_COLUMNS} FROM trip_records WHERE {REQUIRED}",
        "filter_valid_trips": f"SELECT {RAW_COLUMNS} FROM trip_records WHERE {VALID}",
        "job_clean_month": _silver_select("2026-01"),
        "scan_silver_month": _silver_select("2026-02"),
        "cleaning_audit": _audit("2026-01"),
        "quarantine_invalid_trips": _quarantine("2026-01"),
        "gate_non_empty": ("SELECT 'trip_records' AS dataset, '2026-01' AS year_month, COUNT(*) AS row_count "
                           "FROM trip_records WHERE source_month = '2026-01'"),
        "gate_drop_rate": (
            f"WITH {cleaning_ctes('2026-01')}, c AS (SELECT (SELECT COUNT(*) FROM month_rows) AS raw_count, "
            "(SELECT COUNT(*) FROM silver) AS clean_count) SELECT '2026-01' AS year_month, raw_count, clean_count, "
            "CAST(100.0 * (raw_count - clean_count) / raw_count AS DOUBLE) AS drop_pct, "
            "100.0 * (raw_count - clean_count) / raw_count <= 10 AS passed FROM c"),
        "spillover_profile": (
            "SELECT source_month, pickup_month, COUNT(*) AS trip_count, "
            "CASE WHEN pickup_month IS NULL THEN NULL ELSE pickup_month = source_month END AS in_month FROM "
            "(SELECT source_month, strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m') AS pickup_month "
            "FROM trip_records) GROUP BY source_month, pickup_month"),
        "daily_summary": daily("2026-01"),
        "hourly_summary": hourly("2026-01"),
        "location_summary": location("2026-01"),
        "borough_summary": borough("2026-01"),
        "order_summaries": ranked_locations("2026-01"),
        "top_pickup_zones": f"SELECT * FROM ({ranked_locations('2026-01')}) WHERE position <= 10",
        "scan_gold_month": daily("2026-02"),
        "sink_month_partition": _union(daily(m) for m in ("2026-01", "2026-02")),
        "sink_jdbc_append": _union(daily(m) for m in ("2026-01", "2026-02")),
        "sink_replace_month": _union(daily(m) for m in MONTHS),
        "sink_date_partitions": date_partitions,
        "job_aggregate_month": _table_counts("2026-01", {t: t for t in SERVING}, True),
        "job_publish_month": _table_counts("2026-01", SERVING, False),
        "job_backfill_months": _backfill(),
        "join_zone_names": (
            "SELECT c.PULocationID, z.Zone AS zone_name, z.Borough AS borough, c.trip_count FROM "
            "(SELECT PULocationID, COUNT(*) AS trip_count FROM trip_records GROUP BY PULocationID) c "
            f"LEFT JOIN {ZONES} z ON c.PULocationID = z.LocationID"),
        "join_trip_borough": (
            f"SELECT {', '.join('t.' + c.strip() for c in RAW_COLUMNS.split(','))}, z.Zone AS pickup_zone_name, "
            f"z.Borough AS pickup_borough FROM trip_records t LEFT JOIN {ZONES} z ON t.PULocationID = z.LocationID"),
        "profile_partitions": _profile("spread"),
        "profile_nulls": _profile("total nulls"),
        "job_profile_layer": _profile("total spread nulls"),
        "list_partitions": (
            "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY pickup_date ASC NULLS FIRST) AS INTEGER) AS position, "
            f"pickup_date FROM (SELECT DISTINCT pickup_date FROM ({DATED}))) WHERE position <= 100"),
        "earliest_trips": (
            f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {earliest_order}) AS INTEGER) AS position, "
            "tpep_pickup_datetime, PULocationID, DOLocationID, passenger_count, RatecodeID, fare_amount, pickup_date "
            f"FROM ({DATED})) WHERE position <= 10"),
        "filter_time_slice": _time_slice(),
        "scan_zone_csv": "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones",
        "refresh_dimension": "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones",
        "decode_flow_fields": FLOW_FIELDS,
        "flow_events": MESSAGE_EVENTS,
        "net_flow_sliding": net_flow(MESSAGE_EVENTS),
        "job_stream_net_flow": net_flow(MESSAGE_EVENTS),
        "net_flow_tumbling": net_flow(MESSAGE_EVENTS, 15, 15),
        "net_flow_batch": net_flow(RECORD_EVENTS),
        "stream_late_data": late_net_flow(HOUR_BATCH),
        "stream_net_flow_resume": late_net_flow(MEDIAN_BATCH),
        "job_stream_live_flow": (
            "SELECT f.window_start, f.window_end, f.zone_id, z.Zone AS zone_name, z.Borough AS borough, f.taxi_net_flow "
            f"FROM ({late_net_flow(MEDIAN_BATCH)}) f LEFT JOIN {ZONES} z ON f.zone_id = z.LocationID"),
        "job_compact_flow_store": (
            f"SELECT l.*, c.update_count, CAST(timezone('UTC', l.window_start) AS DATE) AS window_date FROM ({LATEST}) l JOIN "
            f"(SELECT window_start, zone_id, COUNT(*) AS update_count FROM ({UPDATE_TIMES}) WHERE window_end IS NOT NULL GROUP BY ALL) c "
            "ON l.window_start = c.window_start AND l.zone_id IS NOT DISTINCT FROM c.zone_id"),
        "job_publish_database": _union(
            f"SELECT '{SERVING[t]}' AS table_name, year_month, {columns} FROM ({_summary(t, m)})"
            for t, columns in DATABASE_COLUMNS.items() for m in MONTHS),
        "stream_message_source": ("SELECT topic, msg_partition, msg_offset, msg_time, decode(key) AS key, "
                                  "decode(value) AS value FROM trip_messages"),
        "stream_flow_source": UPDATE_FIELDS,
        "parse_iso_timestamps": f"SELECT msg_partition, msg_offset, window_start, window_end FROM ({UPDATE_TIMES})",
        "latest_per_key": LATEST,
        "net_flow_named": NAMED,
        "job_stream_flow_materialize": NAMED,
        "stream_materialize_flow": (
            "SELECT window_start, window_end, zone_id, taxi_net_flow, msg_offset AS version, msg_partition, "
            f"CAST(timezone('UTC', window_start) AS DATE) AS window_date FROM ({UPDATE_TIMES}) "
            "WHERE window_start IS NOT NULL AND window_end IS NOT NULL"),
    }
    return sql
