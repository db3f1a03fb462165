"""Landing JSON and staging CSV folders, one sub-folder per run date.

A run owns its date: writing date D replaces ``<root>/ds=D`` and touches no
other date. Files are read with declared schemas; the staging CSV is bound by
header name and a header that differs from the schema fails the read.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnworks.functions.dates import as_date
from kilnworks.schemas import RAW_READING, RAW_READINGS_TABLE, STAGED_TEXT
from kilnworks.sources.warehouse import path_exists

# Fields are written and read exactly: no trimming of padded values.
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A quote inside a field is doubled and backslashes stand for themselves, so
    # that any text, line breaks included, comes back as it was.
    "escape": '"',
    "multiLine": "true",
    # A file with line breaks inside fields is read by one task.
    "maxRecordsPerFile": "1000000",
}


def day_path(root: str, ds) -> str:
    return f"{root.rstrip('/')}/ds={as_date(ds).isoformat()}"


def _require(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input location is missing: {path}")


def write_landing_json(raw: DataFrame, root: str, ds) -> str:
    """Write one run date's raw readings as JSON Lines under ``root/ds=D``,
    replacing an earlier write of that date. Returns the folder."""
    path = day_path(root, ds)
    (raw.where(F.col("ds") == F.lit(as_date(ds)))
     .select(*[f.name for f in RAW_READING.fields])
     .write.mode("overwrite").json(path))
    return path


def read_landing_json(spark: SparkSession, root: str, ds=None) -> DataFrame:
    """Read landed JSON (arrays or JSON Lines) with the declared reading schema.

    With ``ds`` only that date's folder is read, and a missing folder fails.
    The run date comes from the folder name, never from the reading times.
    """
    if ds is not None:
        path = day_path(root, ds)
        _require(spark, path)
        return (spark.read.schema(RAW_READING).json(path)
                .withColumn("ds", F.lit(as_date(ds))))
    return spark.read.schema(RAW_READINGS_TABLE).json(root)


def write_stage_csv(staged: DataFrame, root: str, ds) -> str:
    """Write one date's staged rows as a headed CSV under ``root/ds=D``,
    replacing an earlier write of that date. An empty batch still writes a
    header. Returns the folder."""
    path = day_path(root, ds)
    cols = [f.name for f in STAGED_TEXT.fields]
    (staged.select(*cols).coalesce(1) if staged.isEmpty() else staged.select(*cols)) \
        .write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_stage_csv(spark: SparkSession, root: str, ds) -> DataFrame:
    """Read one date's staged CSV as text fields bound by header name.

    ``enforceSchema=false`` makes Spark compare the header with the declared
    column names and fail on a mismatch instead of binding by position.
    """
    path = day_path(root, ds)
    _require(spark, path)
    # The writer renders NULL as an empty field and an empty text as "";
    # a NUL null marker (never present) keeps the two apart when reading.
    return (spark.read.schema(STAGED_TEXT).options(**CSV_OPTIONS)
            .option("nullValue", "\u0000")
            .option("enforceSchema", "false").csv(path)
            .withColumn("ds", F.lit(as_date(ds))))
