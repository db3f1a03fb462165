"""Surrogate ids: unique, consecutive, increasing 64-bit ids for a batch.

Rows are numbered by where they lie in their Parquet files (file path and row
index), so the same files give the same ids however the scan is split and
however many executors read them. A whole table needs one count per file: no
row moves between tasks. Rows that passed a filter are ranked within blocks of
at most ``BLOCK_ROWS`` file rows, so no task gets more than one block at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: File rows that one block of a filtered table spans.
BLOCK_ROWS = 1 << 20

_FILE = "_kw_file"
_ROW = "_kw_row"
_BLOCK = "_kw_block"
_OFFSET = "_kw_offset"


def assign_ids(df: DataFrame, start: int | Column = 0, id_col: str = "id",
               filtered: bool = False) -> DataFrame:
    """Add ``id_col`` = start + 1 .. start + n over the rows of ``df``.

    ``df`` is a Parquet table as read, or with ``filtered`` one with filters and
    projections on top."""
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    placed = df.withColumns({_FILE: F.col("_metadata.file_path"),
                             _ROW: F.col("_metadata.row_index")})
    block = F.floor(F.col(_ROW) / BLOCK_ROWS) if filtered else F.lit(0)
    placed = placed.withColumn(_BLOCK, block.cast("long"))
    counts = placed.groupBy(_FILE, _BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(_FILE, _BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_FILE, _BLOCK, F.coalesce(F.sum("_n").over(running), F.lit(0))
                            .alias(_OFFSET))
    if filtered:
        position = F.row_number().over(Window.partitionBy(_FILE, _BLOCK).orderBy(_ROW))
        placed = placed.withColumn(_ROW, position - 1)
    return (placed.join(offsets, [_FILE, _BLOCK])
            .withColumn(id_col, (start_col + F.col(_OFFSET) + F.col(_ROW) + F.lit(1)).cast("long"))
            .drop(_FILE, _ROW, _BLOCK, _OFFSET))
