"""Strings of many bytes that occur more than once in a corpus, found by prefix doubling.

A rank names the string of some length that begins at a position; two neighbouring
ranks make the rank of a string twice as long. Ranks are 64-bit fingerprints, so they
grow within the text, and Spark only sorts positions by rank where this can settle
something. Positions whose rank is unique leave, and so do those whose string is past
the wanted length and still repeated:

1. Every window of ``length`` bytes is filed under the smallest rank of half its length
   inside it. Equal windows are filed alike, and neighbours mostly share an entry, so an
   entry stands for some fifty windows.
2. Entries whose half-length rank is unique hold no repeated window. Entries that repeat
   with all the text that their windows cover hold nothing else.
3. Only the windows of the few other entries, and of those they may share windows with,
   are sorted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnworks.llm.common import checkpointed

#: Bytes of text whose ranks are held at a time.
SLICE = 1 << 20
POSITION = np.uint64((1 << 24) - 1)
FIRST, SECOND, HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32)
#: The ranks of single bytes.
BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ranks of two strings after each other."""
    both = left * FIRST
    both += right
    both ^= both >> HALF
    both *= SECOND
    return both


def doubled(values: np.ndarray, join: np.ufunc, length: int) -> np.ndarray:
    """``join`` over every ``length`` neighbours, from runs that grow twofold."""
    have = 1
    while have < length:
        step = min(have, length - have)
        values = join(values[:len(values) - step], values[step:])
        have += step
    return values


class Slices(NamedTuple):
    """Texts of a batch in a row: their bytes, and where each part begins and ends there,
    which text it is from and where it lies in that."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    offset: np.ndarray


def slices(texts: list[bytes | None], length: int) -> Iterator[Slices]:
    """All texts of at least ``length`` bytes. Long ones are cut so that no window is lost."""
    parts, size = [], 0

    def joined() -> Slices:
        text, offset, data = zip(*parts)
        end = np.cumsum([len(part) for part in data])
        return Slices(np.frombuffer(b"".join(data), np.uint8), np.append(0, end[:-1]), end,
                      np.array(text), np.array(offset))

    for number, text in enumerate(texts):
        for at in range(0, len(text or b"") - length + 1, SLICE):
            parts.append((number, at, text[at:at + SLICE + length - 1]))
            size += len(parts[-1][2])
            if size >= SLICE:
                yield joined()
                parts, size = [], 0
    if parts:
        yield joined()


def entries(part: Slices, length: int) -> dict[str, np.ndarray]:
    """The windows of some texts, filed: ``text``, the ``first`` and ``last`` window's place
    in it, the ``half`` rank that they share and the rank of ``all`` they cover."""
    half = (length + 1) // 2
    ranks = doubled(BYTES[part.data], paired, half)
    # The place in the low digits makes the first of equal ranks the smallest.
    placed = ranks & ~POSITION | np.arange(len(ranks), dtype=np.uint64)
    least = (doubled(placed, np.minimum, length - half + 1) & POSITION).astype(np.int64)
    change = np.flatnonzero(np.diff(least, prepend=-1))
    within = part.begin < len(least)
    first = np.union1d(change, part.begin[within])
    last = np.append(first[1:], len(least)) - 1
    of = np.searchsorted(part.end, first, side="right")
    last = np.minimum(last, part.end[of] - length)
    first, last, of = (values[last >= first] for values in (first, last, of))
    window = lambda at: paired(ranks[at], ranks[at + length - half])
    covered = paired(paired(window(first), window(last)), (last - first).astype(np.uint64))
    move = part.offset[of] - part.begin[of]
    return {"text": part.text[of], "half": ranks[least[first]].view(np.int64), "all": covered.view(np.int64),
            "first": first + move, "last": last + move}


def file_windows(docs: DataFrame, length: int) -> DataFrame:
    """``half, all, key, other_key, first, last`` for the entries of all texts."""
    schema = pa.schema([(name, pa.int64()) for name in ("half", "all", "key", "other_key", "first", "last")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {name: batch[name].to_numpy() for name in ("key", "other_key")}
            for part in slices(batch["text"].to_pylist(), length):
                found = entries(part, length)
                found |= {name: values[found["text"]] for name, values in keys.items()}
                yield pa.RecordBatch.from_arrays([pa.array(found[name]) for name in schema.names], schema=schema)

    return docs.mapInArrow(run, ", ".join(f"`{name}` long" for name in schema.names))


def open_windows(docs: DataFrame, length: int) -> DataFrame:
    """``half, window, key, other_key, first`` for every window of the entries in ``open``."""
    names = ("half", "window", "key", "other_key", "first")
    schema = pa.schema([(name, pa.int64()) for name in names])
    half = (length + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, key, other_key, found in zip(*(batch[name].to_pylist() for name in (
                    "text", "key", "other_key", "open"))):
                columns = []
                for entry in found:
                    first, last = entry["first"], entry["last"]
                    data = np.frombuffer(text, np.uint8, last - first + length, first)
                    ranks = doubled(BYTES[data], paired, half)
                    count = last - first + 1
                    window = paired(ranks[:count], ranks[length - half:length - half + count])
                    columns.append((np.full(count, entry["half"]), window.view(np.int64), np.full(count, key),
                                    np.full(count, other_key), np.arange(first, last + 1)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*columns)], schema=schema)

    return docs.mapInArrow(run, ", ".join(f"`{name}` long" for name in names))


def cut(length: int) -> Column:
    """``kept`` and ``removed`` of a text without the windows that ``spans`` name."""
    fields = pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([
        ("start", pa.int64()), ("end", pa.int64())])))])

    def one(text: bytes | None, first: np.ndarray, last: np.ndarray) -> dict:
        if text is None or not len(first):
            return {"kept": text, "removed": []}
        order = np.argsort(first)
        start, end = first[order], np.maximum.accumulate(last[order] + length)
        breaks = np.flatnonzero(start[1:] > end[:-1])
        starts = start[np.append(0, breaks + 1)].tolist()
        ends = end[np.append(breaks, len(end) - 1)].tolist()
        kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        return {"kept": kept, "removed": [{"start": a, "end": b} for a, b in zip(starts, ends)]}

    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        spans = spans.fill_null([])
        flat, sizes = spans.flatten(), np.append(0, np.cumsum(spans.value_lengths().to_numpy()))
        first, last = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("first", "last"))
        return pa.array([one(text, first[a:b], last[a:b]) for text, a, b in zip(
            texts.to_pylist(), sizes, sizes[1:])], fields)

    return F.arrow_udf(run, "kept binary, removed array<struct<start: bigint, end: bigint>>")("text", "spans")


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts anywhere else.

    "Anywhere else" is another document or another place in the same one, overlapping
    or not; strings never reach across documents and are judged on the texts as given.
    Returns ``doc_id``, ``n_bytes``, ``removed`` (the ``start`` and ``end`` of maximal
    removed runs, in bytes) and ``kept`` (the bytes that remain) for every row; a cut may
    fall inside a character. Repeated rows count as occurrences of each other, so their
    texts go altogether. Null texts count as empty; texts shorter than ``length`` stay.
    """
    if length < 2:
        raise ValueError("length must be 2 or more")
    # Two hashes of id and text tell rows apart, except for repeated ones, which end up alike.
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).select(
        "*", F.xxhash64("doc_id", "text").alias("key"),
        F.xxhash64(F.lit(length), "doc_id", "text").alias("other_key"))
    keys, place = ["key", "other_key"], F.struct("key", "other_key", "first")
    alike, around = Window.partitionBy("half", "all"), Window.partitionBy("half")
    # One of each kind of settled entry stays open beside others that may hold some of its windows.
    filed = (file_windows(docs.select("text", *keys), length)
             .withColumn("settled", F.count("*").over(alike) > 1)
             .withColumn("one", F.min(place).over(alike) == place)
             .withColumn("times", F.count("*").over(around))
             .withColumn("unsettled", F.max(~F.col("settled")).over(around)).filter("times > 1"))
    spans = checkpointed(filed.groupBy(keys).agg(
        F.collect_list(F.when(F.col("settled"), F.struct("first", "last"))).alias("settled"),
        F.collect_list(F.when(F.col("unsettled") & F.col("one"), F.struct("first", "last", "half"))).alias("open")))
    windows = open_windows(docs.select("text", *keys).join(
        spans.filter(F.size("open") > 0).select(*keys, "open"), keys), length)
    equal = Window.partitionBy("half", "window")
    # Dealt by their half, the windows of an entry stay together and shrink well on disk.
    single = (windows.repartition("half").withColumn("times", F.count("*").over(equal)).filter("times > 1")
              .select(*keys, F.struct("first", F.col("first").alias("last")).alias("span")))
    found = single.union(spans.select(*keys, F.explode("settled"))).groupBy(keys).agg(
        F.collect_list("span").alias("spans"))
    return docs.join(found, keys, "left").withColumn("cut", cut(length)).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "cut.removed", "cut.kept")
