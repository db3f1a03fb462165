"""Near-duplicate documents by MinHash with one permutation.

Every word shingle is hashed once. The hash says which of the signature's bins
the shingle falls into, and each bin keeps its smallest hash; an empty bin copies
a filled one picked by a fixed random order (optimal densification). Bands of
bins make bucket keys. A bucket doesn't emit all its pairs: its members are
compared with a hub, on their full shingle sets, and buckets that still hold
several components once more with another. What is left is compared wherever two
sets share one of their rarest shingles, which misses no link.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnworks.llm.common import checkpointed, per_text
from kilnworks.operators.components import connected_components

BANDS = 32
BAND_ROWS = 5
BINS = BANDS * BAND_ROWS
ODD = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
#: For every bin, the order in which it asks the others for a value.
DONORS = np.random.default_rng(11).random((BINS, BINS)).argsort(axis=1).argsort(axis=1)


class WordHashes(dict):
    """64-bit hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def chained(parts: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each row of columns, in which their order counts."""
    total = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        total = (total ^ part) * ODD
        total ^= total >> HALF
    return total


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self, size: int, remembered: int = 500_000):
        self.size, self.remembered, self.hashes = size, remembered, WordHashes()

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = text.lower().split() if text else []
        if len(self.hashes) > self.remembered:
            self.hashes.clear()
        hashed = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        if not words:
            return hashed
        size = min(self.size, len(words))
        count = len(words) - size + 1
        return np.unique(chained([hashed[i:i + count] for i in range(size)]))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bucket keys of a non-empty sorted array of shingle hashes."""
    bins = ((shingles >> HALF) * np.uint64(BINS) >> HALF).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[first]
    signature = np.zeros(BINS, np.uint64)
    signature[filled] = shingles[first]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        donors = filled[DONORS[np.ix_(empty, filled)].argmin(axis=1)]
        signature[empty] = signature[donors]
    bands = signature.reshape(BANDS, BAND_ROWS)
    return chained([np.arange(BANDS, dtype=np.uint64), *bands.T]).view(np.int64)


def describe(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: the number of shingles, a 128-bit digest of their set, its bucket keys."""
    shingler = Shingler(shingle_words)

    def digest(text: bytes | None) -> tuple:
        shingles = shingler(text)
        if not len(shingles):
            return 0, None, []
        return (len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                band_keys(shingles).tolist())

    column = per_text(digest, "n_shingles long, digest binary, keys array<long>")
    return docs.select("doc_id", column("text").alias("d")).select("doc_id", "d.*")


def shingle_sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """``id, shingles`` of the documents whose ids are in ``ids``."""
    shingler = Shingler(shingle_words)
    column = per_text(lambda text: (shingler(text).view(np.int64).tolist(),),
                      "shingles array<long>")
    return (docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi")
            .select("id", column("text")["shingles"].alias("shingles")))


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``hub, id`` pairs whose sets share at least ``percent`` of their union."""
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    union = F.size("shingles") + F.size("hub_shingles") - shared
    hubs = sets.toDF("hub", "hub_shingles")
    return (pairs.join(sets, "id").join(hubs, "hub")
            .filter(100 * shared >= percent * union).select("hub", "id"))


def rare_shingle_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``hub, id`` of different components among which are all similar ones.

    Every set is put in one order, rarest shingles first. Two sets of m and n shingles
    that share ``percent`` of their union share at least s = (m + n) * percent /
    (100 + percent), so they have a shingle in common among the first m - s + 1 of one
    and n - s + 1 of the other. What a large family shares stands behind these places,
    unless its texts are similar enough to be linked already.

    ``members`` are ``id, component``. The smaller set of a pair takes part with the
    places it needs beside an equal one, the larger with those beside the smallest
    that fits. In each shingle's list the rows of the largest component (``main``)
    aren't paired with each other.
    """
    least = lambda total: F.ceil(total * percent / F.lit(100 + percent) - 1e-9)
    sizes = members.groupBy("component").agg(F.count("*").alias("members"))
    words = members.select("id").join(sets, "id").select(
        "id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = words.groupBy("shingle").agg(F.count("*").alias("times")).filter("times > 1")
    # A shingle of one set only pairs nothing, but takes one of the first places.
    ordered = words.join(common, "shingle").groupBy("id", "n").agg(
        F.array_sort(F.collect_list(F.struct("times", "shingle"))).alias("ordered"))
    n = F.col("n")
    places = (ordered.withColumn("alone", n - F.size("ordered"))
              .withColumn("reach", n - F.ceil(n * percent / F.lit(100) - 1e-9) + 1 - F.col("alone"))
              .filter("reach > 0")
              .select("id", "n", "alone", F.posexplode(F.expr("slice(ordered, 1, int(reach))")))
              .select("id", "n", F.col("col.shingle").alias("shingle"),
                      (F.col("pos") + F.col("alone") + 1).alias("place"))
              .join(members.join(sizes, "component"), "id"))
    short = F.col("place") <= n - least(2 * n) + 1
    lists = places.groupBy("shingle").agg(
        F.max(F.struct("members", "component"))["component"].alias("largest"),
        F.min("component").alias("low"), F.max("component").alias("high"), F.max(short).alias("short")
    ).filter("short and low < high").select("shingle", "largest")
    places = checkpointed(places.join(lists, "shingle").select(
        "shingle", "id", "component", "n", "place", (F.col("component") == F.col("largest")).alias("main")))
    small = places.filter(short).withColumn("with_main", F.explode(
        F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))).alias("a")
    a, b = (lambda name: F.col(f"a.{name}")), (lambda name: F.col(f"b.{name}"))
    needed = least(a("n") + b("n"))
    return small.join(places.alias("b"), (
        (a("shingle") == b("shingle")) & (a("with_main") == b("main")) & (a("component") != b("component"))
        & (F.struct(a("n"), a("id")) < F.struct(b("n"), b("id"))) & (100 * a("n") >= percent * b("n"))
        & (a("place") <= a("n") - needed + 1) & (b("place") <= b("n") - needed + 1))
    ).select(F.least(a("id"), b("id")).alias("hub"), F.greatest(a("id"), b("id")).alias("id")).distinct()


def link_buckets(members: DataFrame, sets: DataFrame, percent: int, rounds: int = 2) -> DataFrame:
    """Components of the bucket members (``key, id, n_shingles``) linked by similar sets.

    In each of a few rounds, every bucket that holds more than one component compares its
    members with one of them, its hub. The first hub is the smallest id, the same for most
    buckets of a group of copies; the next is drawn by a hash for each bucket. Pairs whose
    sizes alone rule out a link aren't compared. Members of buckets that still hold several
    components are then compared by their rarest shingles, which misses no link.
    """
    members = members.withColumn("component", F.col("id"))
    member, links = F.struct("id", "component", "n_shingles"), None
    apart = (F.min("component").alias("low"), F.max("component").alias("high"))
    for turn in range(rounds):
        order = F.xxhash64("id", "key") if turn else F.col("id")
        hubs = members.groupBy("key").agg(F.min_by(member, order).alias("hub"), *apart).filter(
            "low < high").select("key", "hub")
        pairs = members.join(hubs, "key").filter(
            (F.col("component") != F.col("hub.component"))
            & (100 * F.least("n_shingles", "hub.n_shingles")
               >= percent * F.greatest("n_shingles", "hub.n_shingles")))
        found = checkpointed(similar(
            pairs.select(F.greatest("id", "hub.id").alias("id"), F.least("id", "hub.id").alias("hub"))
            .distinct(), sets, percent))
        links = found if links is None else links.union(found)
        members = members.drop("component").join(connected_components(links), "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
    mixed = members.groupBy("key").agg(*apart).filter("low < high").select("key")
    rest = checkpointed(members.join(mixed, "key", "left_semi").select("id", "component").distinct())
    if not rest.isEmpty():
        links = links.union(similar(rare_shingle_pairs(rest, sets, percent), sets, percent))
    return connected_components(links)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every document.

    Documents (``doc_id, text``; other columns are ignored) are linked when their
    sets of lower-cased word shingles share at least ``percent`` of their union.
    Returns ``doc_id, n_shingles, component_id, kept`` for every row: the
    component is named by its smallest id, which is the one kept. A text with
    fewer words than a shingle is one shingle; null texts and texts without
    words have none and stay alone. Rows without an id are kept.

    Equal sets are joined first by their digest, so groups of exact copies take
    part as one document whatever their size.
    """
    described = checkpointed(describe(docs, shingle_words))
    classes = checkpointed(described.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.min_by("keys", "doc_id").alias("keys"),
        F.first("n_shingles").alias("n_shingles")))
    members = classes.filter("id is not null").select(
        F.explode("keys").alias("key"), "id", "n_shingles")
    crowded = members.groupBy("key").count().filter("count > 1").select("key")
    members = checkpointed(members.join(crowded, "key", "left_semi"))
    sets = checkpointed(shingle_sets(docs, members.select("id").distinct(), shingle_words))
    components = link_buckets(members, sets, percent)
    named = classes.select("digest", "id").join(components, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    return described.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id")))
