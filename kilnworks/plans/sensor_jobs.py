"""Sensor load jobs: land, stage and load readings into ``sensor_readings``.

``sensor_readings`` is a path table partitioned by ``ds`` (the run date).
Every job computes its batch, stages it, numbers it with ids above the
table's current maximum and then appends it or replaces whole day
partitions. A run date is always an argument, never read from the rows:
reading times can fall days before the run that landed them.

Ids come from :func:`kilnworks.operators.ids.assign_ids` over the staged
batch, above the table's id high-water mark (a small marker file beside the
data, so a load never scans the whole id column); the table is assumed to
have one writer at a time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnworks.functions.dates import as_date
from kilnworks.functions.readings import celsius_to_fahrenheit, is_normal
from kilnworks.operators import readings as ops
from kilnworks.operators.dedupe import duplicate_groups, keep_first_copy
from kilnworks.operators.ids import assign_ids
from kilnworks.operators.staging import loaded_from_staged, staged_rows
from kilnworks.schemas import READING_COLUMNS, SENSOR_READINGS, STAGED_TEXT
from kilnworks.sources import files
from kilnworks.sources import warehouse as wh
from kilnworks.sources.landing import (
    explode_readings, latest_deliveries, routed_readings, with_decoded_payload,
)

PARTITION = "ds"
COLUMNS = [f.name for f in SENSOR_READINGS.fields]


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def create_readings_table(spark: SparkSession, target: str) -> bool:
    """Create ``sensor_readings`` at ``target`` unless it exists (rows are kept)."""
    return wh.ensure_table(spark, target, SENSOR_READINGS, [PARTITION])


def read_readings(spark: SparkSession, target: str) -> DataFrame:
    return wh.read(spark, target, SENSOR_READINGS)


ID_MARK = "id_high_water"


def id_high_water(spark: SparkSession, target: str) -> int:
    """The largest id handed out for ``target``.

    Loads record it in a marker file next to the data, so a daily load does not
    scan the id column of the whole table; without a marker (a table written by
    other tools) the ids are scanned once.
    """
    mark = wh.read_marker(spark, target, ID_MARK)
    if mark is not None:
        return int(mark)
    return wh.max_value(spark, target, SENSOR_READINGS, "id", 0)


def _number(batch: DataFrame, spark: SparkSession, target: str, now: _dt.datetime
            ) -> tuple[DataFrame, DataFrame, str, int]:
    staged, staging = wh.stage(batch.select(*READING_COLUMNS), "readings-batch")
    start = id_high_water(spark, target)
    # The ids are taken before any row is written: a load that stops midway
    # leaves a gap, never ids that the next load gives again.
    wh.write_marker(spark, target, ID_MARK, str(start + staged.count()))
    rows = (assign_ids(staged, start)
            .withColumn("created_at", F.lit(now).cast("timestamp"))
            .select(*COLUMNS))
    return rows, staged, staging, start


def append_batch(spark: SparkSession, batch: DataFrame, target: str,
                 now: _dt.datetime | None = None) -> DataFrame:
    """Append loaded-shape rows with new ids and one load instant; returns the
    appended rows as stored. Existing rows are never rewritten."""
    now = now or now_utc()
    create_readings_table(spark, target)
    rows, staged, staging, start = _number(batch, spark, target, now)
    days = _days(staged)
    wh.append(rows, target, [PARTITION])
    wh.remove_staging(spark, staging)
    # Read back only the batch's days (partition pruning), then its new ids.
    return read_readings(spark, target).where(
        F.col(PARTITION).isin(days) & (F.col("id") > F.lit(start)))


def replace_days(spark: SparkSession, batch: DataFrame, target: str, days: Iterable,
                 now: _dt.datetime | None = None) -> DataFrame:
    """Make each day in ``days`` hold exactly the batch's rows of that day, with
    new ids; other days keep their rows. Returns the replaced days as stored."""
    now = now or now_utc()
    days = sorted({as_date(d) for d in days})
    create_readings_table(spark, target)
    rows, staged, staging, start = _number(batch, spark, target, now)
    wh.replace_partitions(rows, target, PARTITION, days)
    wh.remove_staging(spark, staging)
    return read_readings(spark, target).where(F.col(PARTITION).isin(days))


# -- batches ---------------------------------------------------------------------

def normal_day_batch(raw: DataFrame, ds) -> DataFrame:
    """Normal raw readings of run date ``ds`` in the loaded shape."""
    d = as_date(ds)
    return ops.normal_readings(raw.where(F.col("ds") == F.lit(d)))


def decoded_deliveries(landing: DataFrame) -> DataFrame:
    """The latest delivery of each landed file with its decoded layout and elements."""
    return with_decoded_payload(latest_deliveries(landing))


def landed_readings(decoded: DataFrame) -> DataFrame:
    """Normal readings of decoded deliveries in the loaded shape."""
    readings = explode_readings(decoded, keep=["ds"]).where(is_normal("temperature"))
    return readings.select(
        "sensor_id", "timestamp",
        F.col("temperature").cast("float").alias("temperature_c"),
        celsius_to_fahrenheit("temperature").cast("float").alias("temperature_f"), "ds")


def _load_landed(spark: SparkSession, landing: DataFrame, quarantine: str | None, load
                 ) -> DataFrame:
    """``load`` the normal readings of the landed files.

    With ``quarantine``, deliveries whose payload can't be read go there (one folder per
    run date, replaced per run). Both come from one staged copy of the decoded rows, so
    payloads are decoded once."""
    if not quarantine:
        return load(landed_readings(decoded_deliveries(landing)))
    staged, staging = wh.stage(routed_readings(latest_deliveries(landing)).where("route != 'anomaly'"), "landed")
    (staged.where("route = 'invalid'").select("file_name", "ds", "landed_at", "payload")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(quarantine))
    loaded = load(staged.where("route = 'normal'").select(*READING_COLUMNS))
    wh.remove_staging(spark, staging)
    return loaded


def _days(df: DataFrame) -> list[_dt.date]:
    # One row per run date: bounded by the calendar, not by the data.
    return [r[0] for r in df.select("ds").distinct().collect()]


# -- jobs --------------------------------------------------------------------------

def sensor_etl_day(spark: SparkSession, landing: DataFrame, target: str, ds,
                   quarantine: str | None = None, now: _dt.datetime | None = None
                   ) -> DataFrame:
    """Load run date ``ds`` from the landing files: keep normal readings of the
    latest delivery of each file, add Fahrenheit, number and append them.
    Running it twice appends the day twice (use :func:`replace_reading_day`
    or :func:`sensor_etl_backfill` for repeatable loads)."""
    d = as_date(ds)
    create_readings_table(spark, target)
    return _load_landed(spark, landing.where(F.col("ds") == F.lit(d)), quarantine,
                        lambda batch: append_batch(spark, batch.withColumn("ds", F.lit(d)),
                                                   target, now))


def append_readings(spark: SparkSession, raw: DataFrame, target: str, ds,
                    now: _dt.datetime | None = None) -> DataFrame:
    """Append run date ``ds``'s normal raw readings, without deduplication."""
    return append_batch(spark, normal_day_batch(raw, ds), target, now)


def replace_reading_day(spark: SparkSession, raw: DataFrame, target: str, ds,
                        now: _dt.datetime | None = None) -> DataFrame:
    """Replace run date ``ds`` with its normal raw readings (idempotent rerun);
    with no normal readings the day becomes empty."""
    return replace_days(spark, normal_day_batch(raw, ds), target, [ds], now)


def sensor_etl_backfill(spark: SparkSession, landing: DataFrame, target: str,
                        quarantine: str | None = None, now: _dt.datetime | None = None
                        ) -> DataFrame:
    """Rebuild every run date present in the landing files in one pass; days
    without landing files are untouched. Returns the whole table."""
    days = _days(landing)
    _load_landed(spark, landing, quarantine,
                 lambda batch: replace_days(spark, batch, target, days, now))
    return read_readings(spark, target)


def refresh_late_landed_days(spark: SparkSession, landing: DataFrame, target: str,
                             cutoff: _dt.datetime | None = None,
                             state: str | None = None, quarantine: str | None = None,
                             now: _dt.datetime | None = None) -> DataFrame:
    """Rebuild only the run dates that received deliveries after ``cutoff``.

    ``cutoff`` defaults to the one recorded at ``state`` by the previous run.
    All deliveries of an affected day count (latest per file). After a
    successful write the newest landed_at seen becomes the recorded cutoff.
    Returns the rebuilt days as stored.
    """
    if cutoff is None:
        if state is None or not wh.path_exists(spark, state):
            raise ValueError("no cutoff given and none recorded")
        cutoff = spark.read.parquet(state).agg(F.max("cutoff")).first()[0]
    late = landing.where(F.col("landed_at") > F.lit(cutoff))
    days = _days(late)
    if not days:
        return read_readings(spark, target).where(F.lit(False))
    affected = landing.where(F.col("ds").isin(days))
    out = _load_landed(spark, affected, quarantine,
                       lambda batch: replace_days(spark, batch, target, days, now))
    if state is not None:
        newest = landing.agg(F.max("landed_at").alias("cutoff"))
        newest.write.mode("overwrite").parquet(state)
    return out


def lacking_readings(expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows of ``expected`` in excess of their copies in ``loaded``.

    Rows compare by run date, sensor, time and Celsius value, NULLs being equal.
    Both sides meet in one sum, which combines copies before the shuffle."""
    key = ["ds", "sensor_id", "timestamp", "temperature_c"]
    both = expected.select(*key, "temperature_f", F.lit(1).alias("_n")).unionByName(
        loaded.select(*key, F.lit(None).cast("float").alias("temperature_f"), F.lit(-1).alias("_n")))
    return (both.groupBy(*key).agg(F.max("temperature_f").alias("temperature_f"),
                                   F.sum("_n").alias("_n"))
            .where(F.col("_n") > 0)
            .withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n"))


def complete_partial_loads(spark: SparkSession, landing: DataFrame, target: str,
                           now: _dt.datetime | None = None) -> DataFrame:
    """Append the landed normal readings that the loaded table still lacks.

    Loaded rows never change. Only run dates with landed files are read. Each run compares
    anew, so one that follows a stopped run appends only what that one didn't. Returns the
    appended rows."""
    create_readings_table(spark, target)
    expected = landed_readings(decoded_deliveries(landing))
    loaded = read_readings(spark, target).where(F.col(PARTITION).isin(_days(landing)))
    return append_batch(spark, lacking_readings(expected, loaded), target, now)


def dedupe_sensor_readings(spark: SparkSession, target: str,
                           now: _dt.datetime | None = None) -> DataFrame:
    """Keep one row per group of copied readings, the one with the smallest id.

    Only days that hold copies are written anew; ids and load times of kept rows are unchanged. A second run finds no copies and
    writes nothing. Returns the whole table.
    """
    table = read_readings(spark, target)
    days = _days(duplicate_groups(table))
    if days:
        kept = keep_first_copy(table.where(F.col(PARTITION).isin(days)))
        wh.replace_partitions(kept.select(*COLUMNS), target, PARTITION, days)
    return read_readings(spark, target)


def quarantine_anomalies(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Write every raw reading the normal filter drops, with its reason, to
    ``folder`` partitioned by ds (days present in ``raw`` are replaced, other
    days kept). Returns the quarantined rows as stored."""
    anomalies = ops.quarantine_anomalies(raw)
    wh.replace_partitions(anomalies, folder, PARTITION, _days(raw))
    stored = wh.read(spark, folder, anomalies.schema)
    return stored.select("sensor_id", "timestamp", "temperature", "status", "ds", "reason")


# -- the three separately runnable stages -----------------------------------------------

def land_raw_readings(raw: DataFrame, landing_root: str, ds) -> str:
    """Stage 1: write run date ``ds``'s raw readings as landing JSON."""
    return files.write_landing_json(raw, landing_root, ds)


def stage_sensor_day(spark: SparkSession, landing_root: str, stage_root: str, ds) -> str:
    """Stage 2: read the day's landing JSON, keep normal readings, add
    Fahrenheit and write a headed CSV for the day (replacing it)."""
    raw = files.read_landing_json(spark, landing_root, ds)
    rows = staged_rows(ops.filter_normal_readings(raw))
    return files.write_stage_csv(rows, stage_root, ds)


def load_staged_day(spark: SparkSession, stage_root: str, target: str, ds,
                    now: _dt.datetime | None = None) -> DataFrame:
    """Stage 3: read the day's staged CSV by header and append it."""
    staged = files.read_stage_csv(spark, stage_root, ds)
    return load_staged_readings(spark, staged, target, ds, now)


def load_staged_readings(spark: SparkSession, staged: DataFrame, target: str, ds,
                         now: _dt.datetime | None = None) -> DataFrame:
    """Append one run date's staged text rows (stray header lines dropped,
    temperatures taken as staged, never recomputed)."""
    missing = [f.name for f in STAGED_TEXT.fields if f.name not in staged.columns]
    if missing:
        raise ValueError(f"staged rows lack columns {missing}")
    d = as_date(ds)
    day = staged.where(F.col("ds") == F.lit(d)) if "ds" in staged.columns else \
        staged.withColumn("ds", F.lit(d))
    batch = loaded_from_staged(day).withColumn("ds", F.lit(d))
    return append_batch(spark, batch, target, now)


def sensor_etl_staged(spark: SparkSession, raw: DataFrame, landing_root: str,
                      stage_root: str, target: str, ds, now: _dt.datetime | None = None
                      ) -> DataFrame:
    """The three stages in order for run date ``ds``; returns the appended rows."""
    land_raw_readings(raw, landing_root, ds)
    stage_sensor_day(spark, landing_root, stage_root, ds)
    return load_staged_day(spark, stage_root, target, ds, now)
