"""Shards of nearly equal bytes, cut at boundaries that a weighted sample suggests.

Documents are ordered by a hash of their text. A sample in which large documents
are likelier gives the boundaries of many small ranges of that order; ranges that
turn out overfull, as one text repeated very often makes them, are subdivided by
document id. Neighbouring ranges then fill one shard after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnworks.llm.common import checkpointed


def range_number(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by bisection."""
    sorted_bounds = F.array(*(F.lit(b) for b in bounds)).cast("array<long>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        (low + step <= len(bounds)) & (F.get(sorted_bounds, low + step - 1) <= value),
        low + step).otherwise(low))


def sampled_bounds(sized: DataFrame, total: int, ranges: int, sample_per_range: int) -> list[int]:
    """Quantiles of ``place`` in a sample that takes rows in proportion to ``size``."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit("bounds")), F.lit(1 << 30)) / float(1 << 30)
    sample = sized.filter(draw * total < F.col("size") * ranges * sample_per_range)
    shares = [i / ranges for i in range(1, ranges)]
    return sorted(set(sample.agg(F.percentile_approx("place", shares, 100_000)).first()[0] or []))


def shard_by_bytes(docs: DataFrame, shards: int, ranges_per_shard: int = 64,
                   sample_per_range: int = 32) -> DataFrame:
    """Put ``doc_id, text`` into ``shards`` shards of nearly equal size.

    Returns ``doc_id, size, text_crc32, shard, slot`` for every row. The size is the
    text's UTF-8 bytes (0 for null) plus 8; slots count a shard's documents without
    gaps from 0. Documents with equal texts share a shard unless their range had to be
    subdivided or a shard ends between them. Sizes differ by about a range
    (a shard's ``ranges_per_shard``-th part) or by the largest document, if that is larger.
    """
    sized = checkpointed(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(8)).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
        F.xxhash64("text").alias("place")))
    total, ranges = sized.agg(F.sum("size")).first()[0] or 1, shards * ranges_per_shard
    # As an exploded value, the bisection isn't copied to the other side of the joins below.
    placed = sized.withColumn("range", F.explode(F.array(range_number(
        F.col("place"), sampled_bounds(sized, total, ranges, sample_per_range)))))

    # Each task of these jobs returns one small row per range at most.
    parts = placed.groupBy("range").agg(
        F.greatest(F.lit(1), F.round(F.sum("size") * F.lit(ranges / total))).cast("long").alias("parts"))
    cut = placed.join(F.broadcast(parts), "range").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.lit("part")), "parts"))
    in_order = Window.orderBy("range", "part")
    before = F.sum("bytes").over(in_order) - F.col("bytes") / 2
    pieces = (cut.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(before * shards / total)).cast("int"))
              .withColumn("first_slot", F.sum("rows").over(
                  Window.partitionBy("shard").orderBy("range", "part")) - F.col("rows"))
              .select("range", "part", "shard", "first_slot"))
    place = F.row_number().over(Window.partitionBy("range", "part").orderBy("place", "doc_id")) - 1
    return (cut.withColumn("nth", place).join(F.broadcast(pieces), ["range", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("nth")).alias("slot")))
