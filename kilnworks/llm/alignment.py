"""How the tokens of two tokenizers lie on one another in the same texts.

Both vocabularies keep a word, the space before it and the marks after it apart from the
next word, so each distinct word is aligned once and remembered. Within a word, the byte
offsets where tokens of both end cut its ids into groups; inside a group every pair of
tokens whose bytes overlap is a link.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnworks.llm.common import checkpointed, kept_by_worker

#: A space that doesn't begin a word, and one that does.
ODD_SPACE, WORD_SPACE = re.compile(r"\A | (?=\s|\Z)"), re.compile(r"(?<=[^ ]) (?=\S)")
#: A link is the byte tokenizer's id times this, plus the piece tokenizer's id.
FACTOR = 1 << 32


def split_words(text: str) -> list[str]:
    """The words of a text, each without the one space before it."""
    return WORD_SPACE.split(text) if ODD_SPACE.search(text) else text.split(" ")


def link(a_ids: list[int], a_ends: dict[int, int], b_ids: list[int], b_ends: dict[int, int],
         cuts: list[int]) -> Iterator[tuple[list[int], list[int], list[int]]]:
    """The ids of both sides in each group, and its links.

    ``a_ends`` and ``b_ends`` say which token ends at a byte; ``cuts`` are the bytes that
    are in both.
    """
    a_from = b_from = 0
    for cut in cuts:
        a_to, b_to = a_ends[cut] + 1, b_ends[cut] + 1
        a_group, b_group = a_ids[a_from:a_to], b_ids[b_from:b_to]
        if len(a_group) == 1 or len(b_group) == 1:
            links = [a * FACTOR + b for a in a_group for b in b_group]
        else:
            # Between two neighbouring ends of either side lies exactly one overlap.
            ends = sorted([(end, 0) for end, at in a_ends.items() if a_from <= at < a_to - 1]
                          + [(end, 1) for end, at in b_ends.items() if b_from <= at < b_to - 1])
            a, b = 0, 0
            links = [a_group[0] * FACTOR + b_group[0]]
            for _, side in ends:
                a, b = a + (side == 0), b + (side == 1)
                links.append(a_group[a] * FACTOR + b_group[b])
        yield a_group, b_group, links
        a_from, b_from = a_to, b_to


class Aligner:
    """Aligns the words of texts and remembers up to ``remembered`` of them."""

    def __init__(self, byte_vocabulary: str, piece_model: str, remembered: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.remembered = remembered
        self.bytewise = Tokenizer.from_file(byte_vocabulary)
        self.bytewise.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_model)
        # Byte-level vocabularies write printable bytes as themselves, the others as letters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted(set(range(256)) - set(shown))
        letters = dict(zip(map(chr, [*shown, *range(256, 256 + len(hidden))]), shown + hidden))
        self.a_bytes = {i: bytes(letters[letter] for letter in token)
                        for token, i in self.bytewise.get_vocab().items()}
        self.b_bytes = [bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                        else self.pieces.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(self.pieces.get_piece_size())]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts = np.zeros((0, 3), np.int64)
        self.links, self.ends = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, word: str, a_ids: list[int], b_ids: list[int], links: list[int]) -> tuple[str | None, int]:
        """The groups of a word as text and their number; its links are appended."""
        a_parts, b_parts = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if not b"".join(a_parts) == b"".join(b_parts) == b" " + word.encode():
            return None, 0
        a_ends = dict(zip(accumulate(map(len, a_parts)), range(len(a_parts))))
        b_ends = dict(zip(accumulate(map(len, b_parts)), range(len(b_parts))))
        written = []
        for a_group, b_group, linked in link(a_ids, a_ends, b_ids, b_ends, sorted(a_ends.keys() & b_ends.keys())):
            written.append(f"{','.join(map(str, a_group))}|{','.join(map(str, b_group))}")
            links += linked
        return ";".join(written), len(written)

    def learn(self, words: list[str]) -> None:
        """Align words that are new."""
        encoded = self.bytewise.encode_batch_fast([f" {word}" for word in words], add_special_tokens=False)
        counts, ends, links = [], [], []
        for word, a, b in zip(words, encoded, self.pieces.encode(words, num_threads=1)):
            groups, number = self.align(word, ids := a.ids, b, links)
            self.numbers[word] = len(self.groups)
            self.groups.append(groups)
            counts += len(ids), len(b), number
            ends.append(len(links))
        self.counts = np.concatenate([self.counts, np.array(counts).reshape(-1, 3)])
        self.ends = np.append(self.ends, np.array(ends) + len(self.links))
        self.links = np.append(self.links, np.array(links, np.int64))

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, bytes | None]]:
        """For every text: the numbers of both sides' tokens and of groups, the groups, the links."""
        nothing = 0, 0, 0, "", None
        if len(self.numbers) > self.remembered:
            self.forget()
        split = [split_words(text) if text else [] for text in texts]
        new = list(dict.fromkeys(word for words in split for word in words if word not in self.numbers))
        if new:
            self.learn(new)
        for words in split:
            if not words:
                yield nothing
                continue
            numbers = [self.numbers[word] for word in words]
            groups = [self.groups[number] for number in numbers]
            if None in groups:
                yield nothing
                continue
            at = np.array(numbers)
            sizes = self.ends[at] - np.where(at, self.ends[at - 1], 0)
            places = np.arange(sizes.sum()) + np.repeat(self.ends[at] - np.cumsum(sizes), sizes)
            yield *self.counts[at].sum(axis=0).tolist(), ";".join(groups), packed(self.links[places])


def packed(links: np.ndarray) -> bytes:
    """Distinct links in ascending order and how often each occurs, compressed."""
    distinct, times = np.unique(links, return_counts=True)
    return zstandard.compress(np.concatenate([np.diff(distinct, prepend=0), times]).tobytes(), 1)


def unpacked(links: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    steps, times = np.split(np.frombuffer(zstandard.decompress(links) if links else b"", np.int64), 2)
    return np.cumsum(steps), times


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Align two tokenizers on every text of ``doc_id, text``.

    ``byte_vocabulary`` is a byte-level file of the tokenizers library, ``piece_model`` a
    sentencepiece model that puts a space before each text; the other side gets that space
    too. Special tokens' names in texts are plain text. Returns ``doc_id, n_a, n_b,
    n_groups, groups, links`` for every row: groups are written ``a1,a2|b1;a3|b2``, links
    are packed for :func:`rate_links`. Null and empty texts, and those that one of the
    tokenizers doesn't give back byte for byte, have no tokens: zeros, ``''`` and null.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((name, pa.int64()) for name in ("n_a", "n_b", "n_groups")),
                        ("groups", pa.string()), ("links", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_by_worker(f"{byte_vocabulary} {piece_model}", lambda: Aligner(byte_vocabulary, piece_model))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                columns = zip(*aligner(some["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays([some["doc_id"], *(
                    pa.array(values, field.type) for values, field in zip(columns, list(schema)[1:]))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary")


def count_links(aligned: DataFrame) -> DataFrame:
    """``link, docs``: in how many rows each distinct link occurs."""
    schema = pa.schema([("link", pa.int64()), ("docs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            links = np.concatenate([known, *(unpacked(value)[0] for value in batch["links"].to_pylist())])
            known, place = np.unique(links, return_inverse=True)
            weights = np.ones(len(links), np.int64)
            weights[:len(docs)] = docs
            docs = np.zeros(len(known), np.int64)
            np.add.at(docs, place, weights)
            if len(known) > 4_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(docs)], schema=schema)
                known, docs = known[:0], docs[:0]
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(docs)], schema=schema)

    return aligned.select("links").mapInArrow(run, "link long, docs long").groupBy("link").agg(F.sum("docs").alias("docs"))


def rate_links(aligned: DataFrame, held: int = 4_000_000) -> DataFrame:
    """Replace the packed ``links`` of :func:`align_tokens` by what they are worth.

    Adds ``n_links``, ``n_best`` (links that no other link of the same byte-level id beats in
    the number of documents that hold it) and ``count_sum`` (these numbers over all links).

    The table of distinct links goes to the tasks in parts of about ``held`` links, one after
    the other, so that its size, which follows the vocabularies and the corpus, bounds the
    number of passes over the packed links and not a worker's memory.
    """
    aligned = checkpointed(aligned)
    counts = count_links(aligned).withColumn("a", F.shiftright("link", 32))
    counts = checkpointed(counts.join(counts.groupBy("a").agg(F.max("docs").alias("most")), "a").select(
        "link", "docs", (F.col("docs") == F.col("most")).alias("best")))
    parts = counts.count() // held + 1
    rated = aligned.withColumns({name: F.lit(0).cast("long") for name in ("n_links", "n_best", "count_sum")})
    for part in range(parts):
        if part:
            rated = checkpointed(rated)
        table = counts.filter(F.pmod(F.xxhash64("link"), F.lit(parts)) == part).sort("link").toArrow()
        worth = link_worth(*(table[name].to_numpy() for name in ("link", "docs", "best")))
        rated = rated.withColumn("worth", worth("links")).withColumns(
            {name: F.col(name) + F.col(f"worth.{name}") for name in ("n_links", "n_best", "count_sum")}).drop("worth")
    return rated.drop("links")


def link_worth(known: np.ndarray, docs: np.ndarray, best: np.ndarray):
    """A function of packed links that sums up those in ``known``."""
    kind = pa.struct([(name, pa.int64()) for name in ("n_links", "n_best", "count_sum")])

    def one(links: bytes | None) -> dict:
        found, times = unpacked(links)
        place = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
        here = known[place] == found if len(known) else np.zeros(len(found), bool)
        place, times = place[here], times[here]
        return {"n_links": int(times.sum()), "n_best": int(times[best[place]].sum()),
                "count_sum": int((times * docs[place]).sum())}

    return F.arrow_udf(lambda column: pa.array([one(value) for value in column.to_pylist()], kind),
                       "n_links long, n_best long, count_sum long")
