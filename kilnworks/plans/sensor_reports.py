"""Read-only sensor reports over a lake folder.

Each report is a function of ``(spark, lake)`` that returns a DataFrame; the
``*_SQL`` constants beside them state the same result in DuckDB SQL over the
lake's tables and serve as reference queries in the tests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnworks.functions.dates import as_date
from kilnworks.operators import readings as ops
from kilnworks.operators import episodes
from kilnworks.operators.dedupe import duplicate_groups
from kilnworks.operators.ids import assign_ids
from kilnworks.plans import sql_fragments as q
from kilnworks.schemas import TABLES
from kilnworks.sources.lake import read_table, table_path
from kilnworks.sources.landing import (
    explode_readings, latest_deliveries, with_decoded_payload,
)
from kilnworks.functions.readings import celsius_to_fahrenheit, is_normal, parse_reading_time


def _raw(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "raw_readings")


def latest_run_date(df: DataFrame) -> _dt.date:
    """The largest run date in a table (one scalar aggregate)."""
    value = df.agg(F.max("ds")).first()[0]
    if value is None:
        raise ValueError("table has no run dates")
    return value


# -- normal readings -------------------------------------------------------

def normal_readings(spark: SparkSession, lake: str) -> DataFrame:
    """Which raw readings are normal, and what they are in Fahrenheit."""
    return ops.normal_readings(_raw(spark, lake))


NORMAL_READINGS_SQL = f"""
SELECT sensor_id, {q.reading_time('"timestamp"')} AS "timestamp",
       CAST(temperature AS FLOAT) AS temperature_c,
       CAST(temperature * 9 / 5 + 32 AS FLOAT) AS temperature_f, ds
FROM raw_readings WHERE {q.normal('temperature')}
"""


def daily_anomaly_share(spark: SparkSession, lake: str) -> DataFrame:
    """Per run date, raw / normal / missing / NaN / high counts and the share kept."""
    return ops.daily_anomaly_share(_raw(spark, lake))


DAILY_ANOMALY_SHARE_SQL = f"""
SELECT ds, count(*) AS raw_rows,
       count(*) FILTER (WHERE {q.normal('temperature')}) AS normal_rows,
       count(*) FILTER (WHERE temperature IS NULL) AS missing_rows,
       count(*) FILTER (WHERE isnan(temperature)) AS nan_rows,
       count(*) FILTER (WHERE temperature >= 100 AND NOT isnan(temperature)) AS high_rows,
       CAST(count(*) FILTER (WHERE {q.normal('temperature')}) AS DOUBLE) / count(*) AS normal_share
FROM raw_readings GROUP BY ds
"""


def quarantine_anomalies(spark: SparkSession, lake: str) -> DataFrame:
    """Every raw reading the normal filter drops, with the reason."""
    return ops.quarantine_anomalies(_raw(spark, lake))


QUARANTINE_ANOMALIES_SQL = f"""
SELECT sensor_id, "timestamp", temperature, status, ds,
       CASE WHEN temperature IS NULL THEN 'missing' WHEN isnan(temperature) THEN 'nan'
            ELSE 'high' END AS reason
FROM raw_readings WHERE NOT coalesce({q.normal('temperature')}, false)
"""


def route_readings(spark: SparkSession, lake: str) -> DataFrame:
    """Each raw reading on its process or skip path, both paths rejoined."""
    return ops.route_readings(_raw(spark, lake)).select(
        "sensor_id", "timestamp", "temperature", "status", "ds", "route", "temperature_f")


ROUTE_READINGS_SQL = f"""
SELECT sensor_id, "timestamp", temperature, status, ds,
       CASE WHEN coalesce({q.normal('temperature')}, false) THEN 'process' ELSE 'skip' END AS route,
       CASE WHEN coalesce({q.normal('temperature')}, false) THEN temperature * 9 / 5 + 32 END
         AS temperature_f
FROM raw_readings
"""


def late_readings(spark: SparkSession, lake: str) -> DataFrame:
    """Readings whose event date differs from their run date."""
    return ops.late_readings(_raw(spark, lake))


LATE_READINGS_SQL = f"""
WITH p AS (SELECT sensor_id, {q.reading_time('"timestamp"')} AS ts, temperature, ds
           FROM raw_readings)
SELECT sensor_id, ts AS "timestamp", temperature, ds, CAST(ts AS DATE) AS event_date,
       CAST(date_diff('day', CAST(ts AS DATE), ds) AS INTEGER) AS days_late
FROM p WHERE ts IS NOT NULL AND CAST(ts AS DATE) <> ds
"""


def round_readings(spark: SparkSession, lake: str) -> DataFrame:
    """Temperatures rounded to two decimals from their exact binary value."""
    return ops.round_readings(_raw(spark, lake))


# printf rounds the exact binary value with ties to even, as the Spark job does.
ROUND_READINGS_SQL = """
SELECT sensor_id, "timestamp", ds, temperature,
       CASE WHEN temperature IS NULL OR isnan(temperature) THEN temperature
            ELSE CAST(printf('%.2f', temperature) AS DOUBLE) END AS rounded,
       CASE WHEN temperature IS NULL OR isnan(temperature) THEN NULL
            ELSE CAST(printf('%.2f', temperature) AS DOUBLE) <> temperature END AS changed
FROM raw_readings
"""


def parse_reading_times(spark: SparkSession, lake: str) -> DataFrame:
    """Distinct reading-time texts, their strict parse and rendering."""
    return ops.parse_reading_times(_raw(spark, lake))


PARSE_READING_TIMES_SQL = f"""
WITH c AS (SELECT "timestamp" AS timestamp_text, count(*) AS rows FROM raw_readings GROUP BY 1)
SELECT timestamp_text, {q.reading_time('timestamp_text')} AS parsed,
       strftime({q.reading_time('timestamp_text')}, '%Y-%m-%d %H:%M:%S') AS rendered, rows
FROM c
"""


def approx_daily_active_sensors(spark: SparkSession, lake: str) -> DataFrame:
    """Per run date, rows and an estimate (within 1% typical error) of distinct sensors."""
    return ops.approx_daily_active_sensors(_raw(spark, lake))


def lookback_readings(spark: SparkSession, lake: str, run_date=None, shift_days: int = -7
                      ) -> DataFrame:
    """Normal readings of the run date ``shift_days`` from ``run_date``.

    Without a run date the latest run date in raw_readings is used. The date
    filter reaches the Parquet scan as a pushed predicate.
    """
    raw = _raw(spark, lake)
    d = as_date(run_date) if run_date is not None else latest_run_date(raw)
    target = d + _dt.timedelta(days=shift_days)
    out = ops.normal_readings(raw.where(F.col("ds") == F.lit(target)))
    return out.withColumn("ds_nodash", F.date_format("ds", "yyyyMMdd"))


LOOKBACK_READINGS_SQL = f"""
SELECT sensor_id, {q.reading_time('"timestamp"')} AS "timestamp",
       CAST(temperature AS FLOAT) AS temperature_c,
       CAST(temperature * 9 / 5 + 32 AS FLOAT) AS temperature_f, ds,
       strftime(ds, '%Y%m%d') AS ds_nodash
FROM raw_readings
WHERE {q.normal('temperature')}
  AND ds = CAST((SELECT max(ds) FROM raw_readings) - INTERVAL 7 DAY AS DATE)
"""


def assign_reading_ids(spark: SparkSession, lake: str) -> DataFrame:
    """Ids M+1..M+n for all normal raw readings, M the largest loaded id.

    Ids follow the rows' places in their files, so the same files give the same
    ids on every run, however the scan is split.
    """
    raw = _raw(spark, lake)
    loaded = read_table(spark, lake, "sensor_readings")
    start = loaded.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    normal = ops.filter_normal_readings(raw).select(
        "sensor_id", parse_reading_time("timestamp").alias("timestamp"),
        "temperature", "ds")
    return assign_ids(normal, start, filtered=True).select(
        "id", "sensor_id", "timestamp", "temperature", "ds")


# -- loaded table audits ----------------------------------------------------

def duplicate_loaded_readings(spark: SparkSession, lake: str) -> DataFrame:
    """Readings loaded more than once, with copy count and first/last id."""
    return duplicate_groups(read_table(spark, lake, "sensor_readings"))


DUPLICATE_LOADED_READINGS_SQL = """
SELECT sensor_id, "timestamp", temperature_c, temperature_f, ds,
       count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM sensor_readings
GROUP BY sensor_id, "timestamp", temperature_c, temperature_f, ds
HAVING count(*) > 1
"""


def check_loaded_fahrenheit(spark: SparkSession, lake: str, tolerance: float = 0.001
                            ) -> DataFrame:
    """Loaded rows whose Fahrenheit is missing or disagrees with the stored Celsius."""
    df = read_table(spark, lake, "sensor_readings")
    expected = celsius_to_fahrenheit(F.col("temperature_c").cast("double"))
    f = F.col("temperature_f").cast("double")
    return (df.where(F.col("temperature_c").isNotNull())
            .select("id", "temperature_c", "temperature_f", expected.alias("expected_f"))
            .where(F.col("temperature_f").isNull()
                   | (F.abs(f - F.col("expected_f")) > F.lit(tolerance))))


CHECK_LOADED_FAHRENHEIT_SQL = """
SELECT id, temperature_c, temperature_f, CAST(temperature_c AS DOUBLE) * 9 / 5 + 32 AS expected_f
FROM sensor_readings
WHERE temperature_c IS NOT NULL
  AND (temperature_f IS NULL
       OR abs(CAST(temperature_f AS DOUBLE) - (CAST(temperature_c AS DOUBLE) * 9 / 5 + 32)) > 0.001)
"""


# -- landing files ------------------------------------------------------------

def read_sensor_json(spark: SparkSession, lake: str) -> DataFrame:
    """Every reading object of every landed delivery, typed, with its file."""
    files = with_decoded_payload(read_table(spark, lake, "landing_files"))
    return explode_readings(files, keep=["file_name", "ds", "landed_at"]).select(
        "file_name", "ds", "landed_at", "sensor_id", "timestamp", "temperature", "status")


def unparseable_deliveries(spark: SparkSession, lake: str) -> DataFrame:
    """Deliveries whose payload is neither one JSON array nor JSON Lines; they
    yield no readings, so they are listed for follow-up."""
    files = with_decoded_payload(read_table(spark, lake, "landing_files"))
    return files.where(F.col("layout") == "invalid").select(
        "file_name", "ds", "landed_at", F.length("payload").alias("payload_chars"))


def audit_landing_files(spark: SparkSession, lake: str) -> DataFrame:
    """Per delivery: layout, number of readings, and how many are normal."""
    files = with_decoded_payload(read_table(spark, lake, "landing_files"))
    from kilnworks.sources.landing import landed_temperature
    temps = F.transform("elements", lambda e: landed_temperature(e["temperature"]))
    normal = F.size(F.filter(temps, lambda t: is_normal(t)))
    return files.select(
        "file_name", "landed_at", "ds", "layout",
        F.size("elements").cast("long").alias("records"),
        normal.cast("long").alias("normal_records"),
        (F.size("elements") - normal).cast("long").alias("anomaly_records"))


def redelivered_landing_files(spark: SparkSession, lake: str) -> DataFrame:
    """Files delivered more than once under one name, and whether content changed.

    Only a 64-bit hash of each payload crosses the shuffle, not the payload.
    """
    files = read_table(spark, lake, "landing_files")
    return (files.groupBy("file_name").agg(
        F.min("ds").alias("ds"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct(F.xxhash64("payload"), F.md5("payload")).alias("_versions"))
        .where(F.col("deliveries") >= 2)
        .select("file_name", "ds", "deliveries", "first_landed_at", "last_landed_at",
                (F.col("_versions") > 1).alias("changed")))


REDELIVERED_LANDING_FILES_SQL = """
SELECT file_name, min(ds) AS ds, count(*) AS deliveries, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, count(DISTINCT payload) > 1 AS changed
FROM landing_files GROUP BY file_name HAVING count(*) >= 2
"""


def landed_normal_readings(spark: SparkSession, lake: str) -> DataFrame:
    """Normal readings of the latest delivery of every landed file, loaded shape."""
    files = with_decoded_payload(latest_deliveries(read_table(spark, lake, "landing_files")))
    readings = explode_readings(files, keep=["ds"])
    return (readings.where(is_normal("temperature"))
            .select("sensor_id", "timestamp",
                    F.col("temperature").cast("float").alias("temperature_c"),
                    celsius_to_fahrenheit("temperature").cast("float").alias("temperature_f"),
                    "ds"))


def reconcile_loaded_days(spark: SparkSession, lake: str) -> DataFrame:
    """Per run date: normal landed readings against loaded rows, missing and extra.

    Both sides are tagged and unioned, then counted per distinct
    (ds, sensor, time, temperature) value in one aggregation (NULLs group
    together, partial counts combine map-side), so no join is needed and
    repeated readings never multiply rows.
    """
    key = ["ds", "sensor_id", "timestamp", "temperature_c"]
    expected = landed_normal_readings(spark, lake).select(
        *key, F.lit(1).alias("e"), F.lit(0).alias("l"))
    loaded = read_table(spark, lake, "sensor_readings").select(
        *key, F.lit(0).alias("e"), F.lit(1).alias("l"))
    per_value = expected.unionByName(loaded).groupBy(*key).agg(
        F.sum("e").alias("e"), F.sum("l").alias("l"))
    per_day = per_value.groupBy("ds").agg(
        F.sum("e").alias("expected_rows"),
        F.sum("l").alias("loaded_rows"),
        F.sum(F.greatest(F.col("e") - F.col("l"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("l") - F.col("e"), F.lit(0))).alias("extra_rows"))
    # Days whose files hold no normal reading still get a row.
    days = (read_table(spark, lake, "landing_files").select("ds")
            .unionByName(read_table(spark, lake, "sensor_readings").select("ds"))
            .distinct())
    counts = ["expected_rows", "loaded_rows", "missing_rows", "extra_rows"]
    return days.join(per_day, "ds", "left").select(
        "ds", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def read_stage_csv(spark: SparkSession, lake: str) -> DataFrame:
    """Staged CSV text rows typed: stray headers dropped, non-numbers flagged."""
    from kilnworks.operators.staging import typed_staged_readings
    # Read with the declared schema, a renamed column would be null throughout.
    found = spark.read.parquet(table_path(lake, "staged_readings")).columns
    if missing := [f.name for f in TABLES["staged_readings"].fields if f.name not in found]:
        raise ValueError(f"staged rows lack columns {missing}")
    return typed_staged_readings(read_table(spark, lake, "staged_readings"))


_NUMBER_SQL = ("CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
               "THEN try_cast({c} AS DOUBLE) END")

READ_STAGE_CSV_SQL = f"""
WITH s AS (
  SELECT * FROM staged_readings
  WHERE NOT coalesce(sensor_id = 'sensor_id' AND "timestamp" = 'timestamp'
                     AND temperature = 'temperature' AND status = 'status'
                     AND temperature_f = 'temperature_f', false)
), t AS (
  SELECT sensor_id, {q.reading_time('"timestamp"')} AS ts,
         {_NUMBER_SQL.format(c='temperature')} AS t_c, status,
         {_NUMBER_SQL.format(c='temperature_f')} AS t_f, ds,
         temperature AS t_text, temperature_f AS f_text
  FROM s
)
SELECT sensor_id, ts AS "timestamp", t_c AS temperature, status, t_f AS temperature_f, ds,
       coalesce((t_text IS NOT NULL AND t_text <> '' AND t_c IS NULL)
                OR (f_text IS NOT NULL AND f_text <> '' AND t_f IS NULL)
                OR ts IS NULL, false) AS bad
FROM t
"""


def sensor_daily_profile(spark: SparkSession, lake: str) -> DataFrame:
    """Per sensor and run date: readings, normal readings, anomalies and the
    min / mean / max of normal temperatures (°C). Partial aggregates combine
    map-side, so a sensor with a large share of readings stays cheap."""
    raw = _raw(spark, lake)
    t = F.col("temperature")
    normal_t = F.when(is_normal(t), t)
    return raw.groupBy("sensor_id", "ds").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_normal(t)).alias("normal_readings"),
        F.count_if(~is_normal(t)).alias("anomalies"),
        F.min(normal_t).alias("min_c"),
        F.avg(normal_t).alias("mean_c"),
        F.max(normal_t).alias("max_c"))


SENSOR_DAILY_PROFILE_SQL = f"""
SELECT sensor_id, ds, count(*) AS readings,
       count(*) FILTER (WHERE {q.normal('temperature')}) AS normal_readings,
       count(*) FILTER (WHERE NOT coalesce({q.normal('temperature')}, false)) AS anomalies,
       min(temperature) FILTER (WHERE {q.normal('temperature')}) AS min_c,
       avg(temperature) FILTER (WHERE {q.normal('temperature')}) AS mean_c,
       max(temperature) FILTER (WHERE {q.normal('temperature')}) AS max_c
FROM raw_readings GROUP BY sensor_id, ds
"""


def landing_delays(spark: SparkSession, lake: str) -> DataFrame:
    """Per run date: deliveries, distinct files, deliveries landed after the
    run date ended (UTC), and the largest delay in hours after the run date's
    end. Tells how far back an incremental refresh must look."""
    files = read_table(spark, lake, "landing_files")
    next_day = F.date_add("ds", 1)
    day_end = F.make_timestamp(F.year(next_day), F.month(next_day), F.dayofmonth(next_day),
                               F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    delay_h = (F.unix_timestamp("landed_at") - F.unix_timestamp(day_end)) / F.lit(3600.0)
    return files.groupBy("ds").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_name").alias("files"),
        F.count_if(F.col("landed_at") >= day_end).alias("late_deliveries"),
        F.greatest(F.max(delay_h), F.lit(0.0)).alias("max_delay_hours"))


LANDING_DELAYS_SQL = """
SELECT ds, count(*) AS deliveries, count(DISTINCT file_name) AS files,
       count(*) FILTER (WHERE landed_at >= CAST(ds + 1 AS TIMESTAMPTZ)) AS late_deliveries,
       greatest(max(epoch(landed_at) - epoch(CAST(ds + 1 AS TIMESTAMPTZ))) / 3600.0, 0.0)
         AS max_delay_hours
FROM landing_files GROUP BY ds
"""


READ_SENSOR_JSON_SQL = f"""
WITH {q.landing_decode('SELECT * FROM landing_files')}
SELECT file_name, ds, landed_at, sensor_id, "timestamp", temperature, status FROM readings
"""

AUDIT_LANDING_FILES_SQL = f"""
WITH {q.landing_decode('SELECT * FROM landing_files')},
per_file AS (
  SELECT file_name, landed_at, count(*) FILTER (WHERE {q.normal('temperature')}) AS normal_records
  FROM readings GROUP BY file_name, landed_at)
SELECT d.file_name, d.landed_at, d.ds, d.layout, CAST(len(d.elements) AS BIGINT) AS records,
       coalesce(p.normal_records, 0) AS normal_records,
       len(d.elements) - coalesce(p.normal_records, 0) AS anomaly_records
FROM decoded d LEFT JOIN per_file p ON d.file_name = p.file_name AND d.landed_at = p.landed_at
"""

RECONCILE_LOADED_DAYS_SQL = f"""
WITH {q.landing_decode(q.LATEST_DELIVERY_SQL)},
expected AS (
  SELECT ds, sensor_id, "timestamp", CAST(temperature AS FLOAT) AS temperature_c, count(*) AS n
  FROM readings WHERE {q.normal('temperature')} GROUP BY ALL),
loaded AS (
  SELECT ds, sensor_id, "timestamp", temperature_c, count(*) AS n FROM sensor_readings GROUP BY ALL),
both_sides AS (
  SELECT coalesce(e.ds, l.ds) AS ds, coalesce(e.n, 0) AS e, coalesce(l.n, 0) AS l
  FROM expected e FULL OUTER JOIN loaded l
    ON e.ds IS NOT DISTINCT FROM l.ds AND e.sensor_id IS NOT DISTINCT FROM l.sensor_id
   AND e."timestamp" IS NOT DISTINCT FROM l."timestamp"
   AND e.temperature_c IS NOT DISTINCT FROM l.temperature_c),
days AS (SELECT ds FROM landing_files UNION SELECT ds FROM sensor_readings),
per_day AS (
  SELECT ds, sum(e) AS expected_rows, sum(l) AS loaded_rows,
         sum(greatest(e - l, 0)) AS missing_rows, sum(greatest(l - e, 0)) AS extra_rows
  FROM both_sides GROUP BY ds)
SELECT d.ds, CAST(coalesce(expected_rows, 0) AS BIGINT) AS expected_rows,
       CAST(coalesce(loaded_rows, 0) AS BIGINT) AS loaded_rows,
       CAST(coalesce(missing_rows, 0) AS BIGINT) AS missing_rows,
       CAST(coalesce(extra_rows, 0) AS BIGINT) AS extra_rows
FROM days d LEFT JOIN per_day p ON d.ds = p.ds
"""


def sensor_hourly_anomaly_rate(spark: SparkSession, lake: str) -> DataFrame:
    """Per sensor and hour of day (from the reading time; rows whose time does
    not parse are left out): readings, anomalies and the anomalous share, to
    find ovens that overheat at particular hours."""
    raw = _raw(spark, lake)
    ts = parse_reading_time("timestamp")
    timed = raw.select("sensor_id", F.hour(ts).alias("hour"),
                       (~is_normal("temperature")).alias("_anomaly")).where(
        F.col("hour").isNotNull())
    return (timed.groupBy("sensor_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("_anomaly").alias("anomalies"))
        .withColumn("anomaly_share", F.col("anomalies") / F.col("readings"))
        .withColumn("hour", F.col("hour").cast("int")))


SENSOR_HOURLY_ANOMALY_RATE_SQL = f"""
WITH t AS (
  SELECT sensor_id, CAST(hour({q.reading_time('"timestamp"')}) AS INTEGER) AS hour,
         NOT coalesce({q.normal('temperature')}, false) AS anomaly
  FROM raw_readings)
SELECT sensor_id, hour, count(*) AS readings, count(*) FILTER (WHERE anomaly) AS anomalies,
       CAST(count(*) FILTER (WHERE anomaly) AS DOUBLE) / count(*) AS anomaly_share
FROM t WHERE hour IS NOT NULL GROUP BY sensor_id, hour
"""


UNPARSEABLE_DELIVERIES_SQL = f"""
WITH {q.landing_decode('SELECT * FROM landing_files')}
SELECT file_name, ds, landed_at, CAST(length(payload) AS INTEGER) AS payload_chars
FROM k WHERE layout = 'invalid'
"""


def overheating_episodes(spark: SparkSession, lake: str) -> DataFrame:
    """Per oven sensor, each run of readings of 100 °C or more: when it began, how hot
    it got and when the oven was normal again."""
    return episodes.overheating_episodes(_raw(spark, lake))


OVERHEATING_EPISODES_SQL = f"""
WITH t AS (
  SELECT sensor_id, {q.reading_time('"timestamp"')} AS read_at, temperature FROM raw_readings
  WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
s AS (SELECT sensor_id, read_at, max(temperature) AS peak FROM t WHERE read_at IS NOT NULL GROUP BY ALL),
n AS (
  SELECT *, count(*) FILTER (WHERE peak < 100) OVER (PARTITION BY sensor_id ORDER BY read_at) AS normals,
         min(read_at) FILTER (WHERE peak < 100) OVER (
           PARTITION BY sensor_id ORDER BY read_at
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_normal
  FROM s)
SELECT sensor_id, min(read_at) AS started_at, max(read_at) AS last_hot_at, count(*) AS hot_seconds,
       max(peak) AS peak_c, min(next_normal) AS recovered_at
FROM n WHERE peak >= 100 GROUP BY sensor_id, normals
"""
