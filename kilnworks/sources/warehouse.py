"""Path-based Parquet tables that change in one step: create, append, replace, update.

Parquet has no transactions, so no file of a table is ever changed. Every write adds
its rows as a new part below ``<table>/_data`` and then a small file in
``<table>/_versions`` that lists what the table consists of. That file appears whole or
not at all, so a job that dies at any point leaves the table as it was, and what it had
written is never read. New content may be computed from the table itself.

An update writes only the rows that change, with their key and new values, below
``<table>/_updates``; readers put them in place. After a number of updates the table is
written anew. A plain folder of Parquet files is a table too; it is read as it is until
a write replaces it. Parts that no version needs any more stay on disk
(:func:`unused_parts` lists them). One job at a time writes to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnworks.operators.keyed import require_unique
from kilnworks.session import scratch_path

PART = "part"
#: Updates that readers merge before the table is written anew.
MOST_UPDATES = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created (never a table path)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small one-line file, replacing any earlier one."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The line that :func:`write_text` wrote, or None."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def _marker(path: str, name: str) -> str:
    # Parquet readers ignore names that start with '_'.
    return f"{path.rstrip('/')}/_{name}"


def write_marker(spark: SparkSession, path: str, name: str, value: str) -> None:
    """Record a table property as a small file ``_<name>`` in the table folder."""
    write_text(spark, _marker(path, name), value)


def read_marker(spark: SparkSession, path: str, name: str) -> str | None:
    """A table property written by :func:`write_marker`, or None."""
    return read_text(spark, _marker(path, name))


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has changed the table since this one read it."""


@dataclass
class Version:
    """What a table consists of.

    ``parts`` maps each part to the partition values it still holds ([] without
    partitions), ``plain`` is None or the partition values that no longer count in the
    table's plain files, and ``updates`` are the parts with new values for ``columns``
    of the rows that ``key`` names, oldest first.
    """

    number: int = 0
    partition: str | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    plain: list[str] | None = None
    updates: list[str] = field(default_factory=list)
    key: str | None = None
    columns: list[str] = field(default_factory=list)


def _names(spark: SparkSession, pattern: str) -> list:
    """The paths that match a glob pattern."""
    fs, jpath = _fs(spark, pattern)
    return [status.getPath() for status in fs.globStatus(jpath) or []]


def current_version(spark: SparkSession, path: str) -> Version:
    """The latest version of a table; version 0 is a plain folder."""
    found = _names(spark, f"{path.rstrip('/')}/_versions/[0-9]*.json")
    if not found:
        return Version(plain=[])
    latest = max(found, key=lambda name: name.getName())
    return Version(**json.loads(read_text(spark, latest.toString())))


def _commit(spark: SparkSession, path: str, version: Version) -> None:
    """Make ``version`` the table's next one."""
    version.number += 1
    folder = f"{path.rstrip('/')}/_versions"
    draft = f"{folder}/_{uuid.uuid4().hex}"
    write_text(spark, draft, json.dumps(asdict(version)))
    fs, jdraft = _fs(spark, draft)
    _, final = _fs(spark, f"{folder}/{version.number:012d}.json")
    if fs.exists(final) or not fs.rename(jdraft, final):
        raise ConcurrentWriteError(f"version {version.number} of {path} exists already")


def _write_part(df: DataFrame, folder: str, partition: str | None, after: Version) -> tuple[str, list[str]]:
    """Write rows as a new part; returns its name, which sorts behind those of the versions
    up to ``after``, and the partition values that it holds."""
    part = f"{after.number + 1:012d}-{uuid.uuid4().hex}"
    columns = [partition, PART] if partition else [PART]
    df.withColumn(PART, F.lit(part)).write.mode("append").partitionBy(*columns).parquet(folder)
    if not partition:
        return part, []
    held = _names(df.sparkSession, f"{folder}/{partition}=*/{PART}={part}")
    return part, sorted(name.getParent().getName().partition("=")[2] for name in held)


def _read_parts(spark: SparkSession, folder: str, schema: T.StructType, parts: dict[str, list[str]],
                partition: str | None) -> DataFrame:
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(PART, T.StringType())])).parquet(folder)
    if not partition:
        return rows.where(F.col(PART).isin(*parts))
    # Only partition columns take part, so files that don't count aren't opened.
    pairs = [f"{value}/{part}" for part, values in parts.items() for value in values]
    return rows.where(F.concat_ws("/", F.col(partition).cast("string"), PART).isin(*pairs))


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a path table with its declared schema."""
    version, rows = current_version(spark, path), None
    if version.plain is not None:
        rows = spark.read.schema(schema).parquet(path)
        if version.plain:
            value = F.col(version.partition).cast("string")
            rows = rows.where(value.isNull() | ~value.isin(*version.plain))
        rows = rows.select(*schema.names, F.lit("").alias(PART))
    if any(version.parts.values()) or version.parts and not version.partition:
        parts = _read_parts(spark, f"{path.rstrip('/')}/_data", schema, version.parts, version.partition).select(
            *schema.names, PART)
        rows = parts if rows is None else rows.unionByName(parts)
    if rows is None:
        return spark.createDataFrame([], schema)
    if not version.updates:
        return rows.drop(PART)
    columns = [schema[name] for name in (version.key, *version.columns)]
    updates = _read_parts(spark, f"{path.rstrip('/')}/_updates", T.StructType(columns),
                          dict.fromkeys(version.updates, []), None)
    latest = updates.groupBy(version.key).agg(F.max_by(F.struct(*version.columns, PART), PART).alias("_last"))
    # Rows that came after an update with their key keep what they came with.
    newer = F.col(f"_last.{PART}") > F.col(PART)
    return rows.join(latest, version.key, "left").select(*(
        F.when(newer, F.col(f"_last.{name}")).otherwise(F.col(name)).alias(name) if name in version.columns
        else F.col(name) for name in schema.names))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> bool:
    """Create an empty table at ``path`` unless one exists; existing rows are
    kept. Returns True when the table was created."""
    if path_exists(spark, path):
        return False
    _commit(spark, path, Version(partition=next(iter(partition_by), None)))
    return True


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows to a table, never touching existing files."""
    spark, partition = df.sparkSession, next(iter(partition_by), None)
    version = current_version(spark, path) if path_exists(spark, path) else Version()
    part, values = _write_part(df, f"{path.rstrip('/')}/_data", partition, version)
    version.partition = partition
    version.parts[part] = values
    _commit(spark, path, version)


def _partition_value(v) -> str:
    return v.isoformat() if hasattr(v, "isoformat") else str(v)


def replace_partitions(rows: DataFrame, path: str, column: str, values: Iterable) -> None:
    """Make partitions ``column = v`` for each v in ``values`` hold exactly ``rows``
    of that value, in one step; other partitions are untouched. ``rows`` may be
    computed from the table."""
    values = sorted({_partition_value(v) for v in values})
    if not values:
        return
    spark = rows.sparkSession
    version = current_version(spark, path) if path_exists(spark, path) else Version()
    part, held = _write_part(rows.where(F.col(column).cast("string").isin(values)),
                             f"{path.rstrip('/')}/_data", column, version)
    version.partition = column
    version.parts = {name: rest for name, old in version.parts.items()
                     if (rest := sorted(set(old) - set(values)))}
    if held:
        version.parts[part] = held
    if version.plain is not None:
        version.plain = sorted({*version.plain, *values})
    _commit(spark, path, version)


def rewrite(df: DataFrame, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table at ``path`` with ``df``, which may read ``path``. The
    rows are written once."""
    spark, partition = df.sparkSession, next(iter(partition_by), None)
    version = current_version(spark, path)
    part, values = _write_part(df.select(*schema.names), f"{path.rstrip('/')}/_data", partition, version)
    _commit(spark, path, Version(version.number, partition, {part: values}))


def update(changes: DataFrame, path: str, schema: T.StructType, key: str, columns: Sequence[str],
           check_unique: bool = True) -> None:
    """Set ``columns`` of the rows whose ``key`` is in ``changes``, as a SQL UPDATE would.

    Only the changed rows are written, and ``changes`` is computed once. Unknown and NULL
    keys are ignored. With ``check_unique`` a repeated key fails before anything changes.
    """
    spark = changes.sparkSession
    table, folder = read(spark, path, schema), f"{path.rstrip('/')}/_updates"
    version = current_version(spark, path)
    known = table.where(F.col(key).isNotNull()).select(F.col(key).alias("_known"))
    typed = changes.select(*(F.col(name).cast(schema[name].dataType).alias(name) for name in (key, *columns)))
    part, _ = _write_part(typed.join(known, F.col(key) == F.col("_known"), "left_semi"), folder, None, version)
    if not _names(spark, f"{folder}/{PART}={part}"):
        return
    if check_unique:
        require_unique(spark.read.parquet(f"{folder}/{PART}={part}"), key)
    version.updates, version.key, version.columns = [*version.updates, part], key, list(columns)
    _commit(spark, path, version)
    if len(version.updates) > MOST_UPDATES:
        rewrite(read(spark, path, schema), path, schema, [version.partition] if version.partition else [])


def unused_parts(spark: SparkSession, path: str) -> list[str]:
    """Folders of a table that its current version doesn't need. Whoever runs the table may
    delete them once no job reads an older version."""
    version, root = current_version(spark, path), path.rstrip("/")
    used = {(part, value) for part, values in version.parts.items() for value in values or [""]}
    found = []
    for name in _names(spark, f"{root}/_data/{PART}=*") + _names(spark, f"{root}/_data/*/{PART}=*"):
        above = name.getParent().getName()
        if (name.getName().partition("=")[2], above.partition("=")[2]) not in used:
            found.append(name.toString())
    return found + [name.toString() for name in _names(spark, f"{root}/_updates/{PART}=*")
                    if name.getName().partition("=")[2] not in version.updates]


def stage(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh staging folder and return it read back.

    The staged copy is deterministic (a plain file scan), independent of the
    tables it was computed from, and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def max_value(spark: SparkSession, path: str, schema: T.StructType, column: str,
              default: int = 0) -> int:
    """Largest value of ``column`` in a table (``default`` when empty)."""
    try:
        value = read(spark, path, schema).agg(F.max(column)).first()[0]
    except AnalysisException:
        return default
    return default if value is None else int(value)
