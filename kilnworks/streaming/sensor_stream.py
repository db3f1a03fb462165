"""Streaming ingest of landed sensor files.

Deliveries ``(file_name, ds, landed_at, payload)`` arrive in landed_at order, as rows
of Parquet files in an inbox or as JSON files in a landing folder. Each file name
counts at its first delivery only. Every micro-batch chooses its new deliveries,
decodes them once and writes all outputs together, as partitions of one folder:

* ``route=normal``: normal readings in the loaded shape,
* ``route=anomaly``: other readings with the reason,
* ``route=invalid``: deliveries whose payload is no JSON array and no JSON Lines.

Below a route lie the run dates (``ds``) and micro-batches (``stream_batch``). A
micro-batch that runs again after a stop replaces exactly its own partitions, and it
ignores the names it noted itself, so restarts neither lose nor repeat a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilnworks.schemas import LANDING_FILES, STREAMED
from kilnworks.sources.landing import first_deliveries, routed_readings, stream_landing_folder
from kilnworks.sources.warehouse import path_exists

ROUTES = ("normal", "anomaly", "invalid")
BATCH = "stream_batch"


def read_deliveries(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    """Stream of landing deliveries from Parquet files dropped in ``inbox``."""
    reader = spark.readStream.schema(LANDING_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


def ingest_batch(deliveries: DataFrame, number: int, sink: str, seen: str,
                 routes: Sequence[str] = ROUTES) -> None:
    """Write what one micro-batch of deliveries adds to ``sink`` and note its file names in ``seen``."""
    spark = deliveries.sparkSession
    new = first_deliveries(deliveries)
    if path_exists(spark, seen):
        noted = spark.read.schema(f"file_name string, {BATCH} long").parquet(seen)
        new = new.join(noted.where(F.col(BATCH) < number), "file_name", "left_anti")
    rows = routed_readings(new).where(F.col("route").isin(*routes)).withColumn(BATCH, F.lit(number))
    (rows.hint("rebalance", "route", "ds").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("route", "ds", BATCH).parquet(sink))
    deliveries.select("file_name").distinct().write.mode("overwrite").parquet(f"{seen}/{BATCH}={number}")


def read_route(spark: SparkSession, sink: str, route: str) -> DataFrame:
    """The rows that the stream has written on one route."""
    return spark.read.schema(STREAMED).parquet(sink).where(F.col("route") == route)


def _start(deliveries: DataFrame, sink: str, checkpoint: str, routes: Sequence[str], available_now: bool
           ) -> StreamingQuery:
    writer = deliveries.writeStream.option("checkpointLocation", f"{checkpoint}/stream").foreachBatch(
        lambda batch, number: ingest_batch(batch, number, sink, f"{checkpoint}/seen_files", routes))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_sensor_ingest(spark: SparkSession, inbox: str, sink: str, checkpoint: str,
                        routes: Sequence[str] = ROUTES, available_now: bool = True) -> StreamingQuery:
    """Start the ingest of the deliveries that arrive in ``inbox`` (see the module's outputs).

    ``sink`` is a folder apart from the loaded table; read it with :func:`read_route`. Only the
    named ``routes`` are written. With ``available_now`` the stream processes what has landed
    and stops."""
    return _start(read_deliveries(spark, inbox), sink, checkpoint, routes, available_now)


def start_folder_ingest(spark: SparkSession, landing_folder: str, sink: str, checkpoint: str,
                        routes: Sequence[str] = ROUTES, available_now: bool = True) -> StreamingQuery:
    """The same for landed JSON files, straight from the landing folder."""
    return _start(stream_landing_folder(spark, landing_folder), sink, checkpoint, routes, available_now)
