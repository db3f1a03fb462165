"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three neighbouring letters are
bound by permuting (rotating) their vectors by place and multiplying them; a text
is the sum of its bound trigrams. Languages are the sums of their texts, and a
text belongs to the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnworks.llm.common import per_text

UNKNOWN = "und"
#: One bit for every code point: whether it is a letter.
LETTERS = np.packbits([chr(code).isalpha() for code in range(sys.maxunicode + 1)], bitorder="little")
#: The bits of a code point in the number of a trigram.
CODE_BITS = 21
TRIGRAM_BLOCK = 64
#: Numbers of trigrams for which the usual cosines are learned.
LENGTHS = 2 ** np.arange(2, 12)
#: Sums of vectors are whole numbers of this fraction, so their order doesn't matter.
FRACTION = 2.0 ** -30


def letters(text: str) -> str:
    """Lower-cased words without digits and marks, with single spaces around them."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = (LETTERS[codes >> 3] >> (codes & 7).astype(np.uint8) & 1).astype(bool)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    return np.where(letter, codes, ord(" "))[kept].astype("<u4").tobytes().decode("utf-32-le")


def trigrams(spaced: str) -> np.ndarray:
    """A number for every three neighbours in what ``letters`` returned."""
    codes = np.frombuffer(spaced.encode("utf-32-le"), "<u4").astype(np.int64)
    return (codes[:-2] << 2 * CODE_BITS) | (codes[1:-1] << CODE_BITS) | codes[2:]


class Encoder:
    """Turns texts into vectors; letters get theirs from the seed when first seen.

    Up to ``remembered`` bound trigrams are kept for the texts that follow.
    """

    def __init__(self, dims: int, seed: int, remembered: int = 1 << 15):
        self.dims, self.seed, self.remembered = dims, seed, remembered
        self.letters: dict[int, int] = {}
        self.places = [np.empty((0, dims), np.int8)] * 3
        self.known: dict[int, int] = {}
        self.bound = np.empty((0, dims), np.int8)
        self.block = np.empty((0, dims), np.float32)

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """The table rows of code points, after adding those not seen before."""
        seen, at = np.unique(codes, return_inverse=True)
        new = [int(c) for c in seen if int(c) not in self.letters]
        if new:
            fresh = np.stack([np.random.default_rng([self.seed, c]).integers(
                0, 2, self.dims, np.int8) * 2 - 1 for c in new])
            self.places = [np.concatenate([table, np.roll(fresh, shift, axis=1)])
                           for shift, table in enumerate(self.places)]
            self.letters.update({c: len(self.letters) + i for i, c in enumerate(new)})
        return np.array([self.letters[int(c)] for c in seen])[at]

    def places_of(self, distinct: np.ndarray) -> list[int]:
        """Where the vectors of at most ``TRIGRAM_BLOCK`` different trigrams are in ``bound``."""
        wanted = distinct.tolist()
        rows = list(map(self.known.get, wanted))
        if None not in rows:
            return rows
        new = [trigram for trigram, row in zip(wanted, rows) if row is None]
        if len(self.known) + len(new) > self.remembered:
            self.known.clear()
            new = wanted
        if not len(self.bound):
            self.bound = np.empty((self.remembered, self.dims), np.int8)
            self.block = np.empty((TRIGRAM_BLOCK, self.dims), np.float32)
        codes = np.array(new) >> np.array([[2], [1], [0]]) * CODE_BITS & (1 << CODE_BITS) - 1
        first, second, third = self.rows(codes.ravel()).reshape(3, -1)
        start = len(self.known)
        self.bound[start:start + len(new)] = (
            self.places[2][first] * self.places[1][second] * self.places[0][third])
        self.known.update(zip(new, range(start, start + len(new))))
        return [self.known[trigram] for trigram in wanted]

    def total(self, distinct: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The sum of the bound vectors of trigrams, each so many ``times``; one for each row of these."""
        times, total = times.astype(np.float32), np.zeros((*times.shape[:-1], self.dims), np.float32)
        for at in range(0, len(distinct), TRIGRAM_BLOCK):
            rows = self.places_of(distinct[at:at + TRIGRAM_BLOCK])
            vectors = self.block[:len(rows)]
            vectors[:] = self.bound[rows]
            total += times[..., at:at + TRIGRAM_BLOCK] @ vectors
        return total

    def beginnings(self, spaced: str, sizes: np.ndarray) -> np.ndarray:
        """The vectors of the first trigrams of a text, for each of the rising ``sizes``."""
        distinct, at = np.unique(trigrams(spaced)[:sizes[-1]], return_inverse=True)
        part = np.repeat(np.arange(len(sizes)), np.diff(sizes, prepend=0))
        times = np.bincount(part * len(distinct) + at, minlength=len(sizes) * len(distinct))
        return unit(self.total(distinct, times.reshape(len(sizes), -1).cumsum(axis=0)))

    def encode(self, text: str) -> np.ndarray | None:
        """The bundled trigrams of a text; None if it has no letter."""
        return self.bundle(letters(text))

    def bundle(self, spaced: str) -> np.ndarray | None:
        """The same for what ``letters`` returned."""
        return None if spaced.isspace() else unit(self.total(*np.unique(trigrams(spaced), return_counts=True)))


def unit(total: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in the same directions; those of zeros stay."""
    length = np.sqrt(np.vecdot(total, total))[..., None]
    return total / np.where(length, length, 1)


@dataclass
class LanguageProfiles:
    """Language names, their unit prototypes, what made the letter vectors, and the least
    usual cosine of a text with each of ``LENGTHS`` trigrams."""

    languages: list[str]
    prototypes: np.ndarray
    seed: int
    least: np.ndarray

    def column(self, text: Column | str) -> Column:
        """A struct of ``lang_pred``, ``score`` (the cosine, at least 0) and ``least`` of a text column.

        ``least`` is the lowest cosine that is still usual for so short a text. Null
        texts and texts without a letter are ``und`` with score 0.
        """
        encoder = Encoder(self.prototypes.shape[1], self.seed)

        def predict(text: bytes | None) -> tuple[str, float, float]:
            spaced = letters(text.decode("utf-8", "replace")) if text else " "
            vector = encoder.bundle(spaced)
            if vector is None or not self.languages:
                return UNKNOWN, 0.0, 0.0
            cosines = self.prototypes @ vector
            best = int(cosines.argmax())
            return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), float(
                np.interp(np.log2(len(spaced) - 2), np.log2(LENGTHS), self.least))

        return per_text(predict, "lang_pred string, score double, least double")(text)


def least_cosines(labelled: DataFrame, languages: list[str], prototypes: np.ndarray, seed: int,
                  spread: float = 3.0) -> np.ndarray:
    """The lowest usual cosine of a text with its own language, for each of ``LENGTHS``.

    Few texts are very short, so the beginnings of all ``labelled`` texts (``text, lang``)
    stand for them. The limit is the lower quartile less ``spread`` times the distance
    between the quartiles, at least 0.
    """
    own = dict(zip(languages, prototypes))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(prototypes.shape[1], seed)
        for batch in batches:
            found = []
            for text, lang in zip(*(column.to_pylist() for column in batch.columns)):
                spaced = letters(text)
                sizes = LENGTHS[LENGTHS <= len(spaced) - 2]
                if lang in own and len(sizes):
                    found += zip(sizes.tolist(), (encoder.beginnings(spaced, sizes) @ own[lang]).tolist())
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()),
                                              pa.array([x[1] for x in found], pa.float64())], ["size", "cosine"])

    rows = (labelled.select("text", "lang").mapInArrow(measure, "size long, cosine double").groupBy("size")
            .agg(F.percentile_approx("cosine", [0.25, 0.75]).alias("q")).collect())
    found = {row["size"]: max(0.0, row["q"][0] - spread * (row["q"][1] - row["q"][0])) for row in rows}
    known = sorted(found)
    return np.interp(LENGTHS, known, [found[size] for size in known]) if known else np.zeros(len(LENGTHS))


def learn_profiles(labelled: DataFrame, dims: int = 1024, seed: int = 7) -> LanguageProfiles:
    """Bundle one prototype per language from all rows of ``text, lang``.

    Rows without a language or text are left out. Tasks return one partial sum per
    language and Spark adds these up, so the driver gets one vector per language.
    """
    known = labelled.select("lang", "text").dropna()

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(dims, seed), {}
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                if (vector := encoder.encode(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + np.rint(vector / FRACTION).astype(np.int64)
        yield pa.RecordBatch.from_pydict(
            {"lang": list(sums), "total": [v.tolist() for v in sums.values()]},
            schema=pa.schema([("lang", pa.string()), ("total", pa.list_(pa.int64()))]))

    sums = (known.mapInArrow(bundle, "lang string, total array<long>")
            .select("lang", F.posexplode("total").alias("place", "part"))
            .groupBy("lang", "place").agg(F.sum("part").alias("total"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "total")))["total"].alias("total")))
    totals = {row["lang"]: np.array(row["total"], float) for row in sorted(sums.collect())}
    languages = list(totals)
    prototypes = np.array([unit(total) for total in totals.values()], np.float32).reshape(len(languages), dims)
    return LanguageProfiles(languages, prototypes, seed, least_cosines(known, languages, prototypes, seed))
