"""Helpers that the text operators share."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from kilnworks.session import checkpoint_root


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share (``spark.checkpoint.dir``).

    A local session without one gets a fresh temporary folder. On a cluster
    such a folder would differ from machine to machine, so there it is an error.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local["):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return checkpoint_root(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, where it outlives executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def id_bucket(doc_id: Column | str, buckets: int) -> Column:
    """crc32 of the id's decimal text, modulo ``buckets``: a split that never changes."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str)
                   else doc_id.cast("string")) % buckets


def bounded_sample(df: DataFrame, rows: int, key: str = "doc_id",
                   per: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` (for each value of ``per``, when given).

    Rows are picked by a hash of ``key``, so the same rows come back however
    the table is split. A group with fewer rows is taken whole. Only the columns
    ``key`` and ``per`` are read to count the groups.
    """
    groups = [per] if per else []
    shares = df.groupBy(*groups).agg(
        F.try_divide(F.lit(float(rows)), F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    if per:
        return df.join(F.broadcast(shares), per).filter(draw < F.col("_share")).drop("_share")
    share = shares.first()["_share"]
    return df.filter(draw < (1.0 if share is None else share))


def kept_by_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when this Python process first asked for ``key``.

    Functions sent by value lose their module's globals after each task. Objects that
    are slow to build are kept in a module of their own for the tasks that follow.
    """
    kept = vars(sys.modules.setdefault("kept_by_worker", ModuleType("kept_by_worker")))
    if key not in kept:
        kept[key] = make()
    return kept[key]


def per_batch(function: Callable[[list[bytes | None]], list[tuple]],
              fields: str) -> Callable[..., Column]:
    """A vectorised UDF that applies ``function`` to the UTF-8 bytes of a batch of texts.

    ``function`` gets None for a null text and returns, for every text, one value for
    each of ``fields`` (a DDL string); the column is a struct of them.
    """
    schema = T.StructType.fromDDL(fields)
    kind = to_arrow_type(schema)

    def run(texts: pa.Array) -> pa.Array:
        rows = function(texts.cast(pa.binary()).to_pylist())
        columns = zip(*rows) if rows else [[] for _ in kind]
        return pa.StructArray.from_arrays(
            [pa.array(list(values), field.type) for values, field in zip(columns, kind)],
            fields=list(kind))

    return F.arrow_udf(run, schema)


def per_text(function: Callable[[bytes | None], tuple], fields: str) -> Callable[..., Column]:
    """Like ``per_batch``, for a ``function`` of one text."""
    return per_batch(lambda texts: [function(text) for text in texts], fields)
