"""Read the lake's tables by name.

A lake folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of files). Every table is read with its declared
schema so that column types never depend on what a file happens to contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilnworks.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in the lake folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the lake folder ``root`` with its declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
