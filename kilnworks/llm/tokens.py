"""Texts as token ids: encoding that remembers words, and memory-mapped id files.

A folder of token files holds, for each part, the ids of its documents without
gaps (``.ids``, the smallest unsigned type that fits the vocabulary), the
documents' ids (``.docs``, 64-bit) and where each ends within the part (``.ends``,
64-bit). Documents follow one another in ascending order of their id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnworks.llm.common import kept_by_worker

END = b" "
#: Bytes of text that are split into words at a time.
SLICE = 1 << 20
#: A mark after a letter, which a vocabulary of words never joins with it.
MARK = re.compile(rb"(?<=[A-Za-z])[.,!?;:]")
NO_ID = np.iinfo(np.int64).min


class Words(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def spelled(text: bytes | None) -> list[bytes]:
    """The words of a text and the marks after them, in lower case.

    Texts that may name a special token, such as ``<|end|>``, keep their case.
    """
    text = text or b""
    return MARK.sub(rb" \g<0>", text if b"<|" in text else text.lower()).split()


class TextEncoder:
    """Encodes texts with a file of the tokenizers library and ends each with ``end_id``.

    If the vocabulary ignores case and white space and keeps words apart, every distinct
    word is encoded once and remembered (up to ``remembered`` words); otherwise whole
    texts are encoded.
    """

    def __init__(self, path: str, end_id: int, remembered: int = 600_000):
        self.path, self.end_id, self.remembered = path, end_id, remembered
        self.forget()

    def forget(self) -> None:
        self.words = Words({END: 0})
        self.ids = np.array([self.end_id], np.uint32)
        self.ends = np.array([1])

    @cached_property
    def tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        return Tokenizer.from_file(self.path)

    @cached_property
    def by_word(self) -> bool:
        sample = "It's <b>Ab,</b> \n cde. Fgh!?\tIJ; 12,5 k:l"
        whole, *parts = self.encode_all([sample, *(w.decode() for w in spelled(sample.encode()))])
        return whole.tolist() == np.concatenate(parts).tolist()

    @cached_property
    def letters_only(self):
        """The same vocabulary without the search for marks and digits inside words, and
        which ids end a word; None if ids don't tell."""
        from tokenizers import Tokenizer, pre_tokenizers
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            return None
        plain = Tokenizer.from_file(self.path)
        plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        last = np.zeros(plain.get_vocab_size(), bool)
        last[[i for token, i in plain.get_vocab().items() if token.endswith(suffix)]] = True
        return plain, last

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of every word. Words of letters alone are encoded many at a time."""
        if not self.letters_only:
            return self.encode_all(words)
        plain, last = self.letters_only
        simple = np.array([word.isalpha() and word.lower().isalpha() for word in words])
        found: list[np.ndarray] = [np.empty(0, np.uint32)] * len(words)
        for place, ids in zip(np.flatnonzero(~simple), self.encode_all(
                [word for word, alone in zip(words, simple) if not alone])):
            found[place] = ids
        places = np.flatnonzero(simple)
        groups = [places[at:at + 64] for at in range(0, len(places), 64)]
        for group, encoded in zip(groups, plain.encode_batch_fast(
                [" ".join(words[i] for i in group) for group in groups], add_special_tokens=False)):
            ids = np.array(encoded.ids, np.uint32)
            ends = np.flatnonzero(last[ids]) + 1
            for place, start, end in zip(group, [0, *ends], ends):
                found[place] = ids[start:end]
        return found

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text ends among them."""
        ids, ends, begin, size = [], [], 0, 0
        for at, text in enumerate(texts, 1):
            size += len(text or b"")
            if size >= SLICE or at == len(texts):
                part, stops = self.encode_slice(texts[begin:at])
                ends.append(stops + sum(map(len, ids)))
                ids.append(part)
                begin, size = at, 0
        return np.concatenate(ids), np.concatenate(ends)

    def encode_slice(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            parts = [np.append(ids, np.uint32(self.end_id)) for ids in
                     self.encode_all([(text or b"").decode("utf-8", "replace") for text in texts])]
            return np.concatenate(parts), np.cumsum([len(part) for part in parts])
        if len(self.words) > self.remembered:
            self.forget()
        known = len(self.words)
        split = [spelled(text) for text in texts]
        sizes = np.fromiter((len(words) + 1 for words in split), np.int64, len(split))
        ended = chain.from_iterable(chain(words, (END,)) for words in split)
        numbers = np.fromiter(map(self.words.__getitem__, ended), np.int64, sizes.sum())
        if len(self.words) > known:
            new = [word.decode("utf-8", "replace") for word in list(self.words)[known:]]
            parts = self.encode_words(new)
            self.ids = np.concatenate([self.ids, *parts])
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) for x in parts]))
        lengths = np.diff(self.ends, prepend=0)[numbers]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(self.ends[numbers] - ends, lengths)
        return self.ids[places], ends[np.cumsum(sizes) - 1]


def text_encoder(path: str, end_id: int) -> TextEncoder:
    """The encoder of this Python process, with the words it has met so far."""
    return kept_by_worker(f"{path} {end_id}", lambda: TextEncoder(path, end_id))


def mounted(folder: str) -> str:
    """The path of a folder that all machines have mounted, from a path or file URI."""
    where = urlparse(folder)
    if where.scheme not in ("", "file"):
        raise ValueError(f"token files are memory-mapped and need a mounted folder, not {folder}")
    return unquote(where.path)


@dataclass
class TokenPart:
    """One part: its number and size, the bytes of an id, the ids of all parts before it."""

    part: int
    docs: int
    tokens: int
    id_bytes: int
    base: int


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> list[TokenPart]:
    """Encode ``doc_id, text`` into token files in a new folder that all machines share.

    Null texts count as empty: their document is the end id alone. Rows without a
    ``doc_id`` come first. A part is written under a temporary name and renamed
    when whole, so a task that runs twice leaves one complete part.
    """
    folder = mounted(folder)
    os.makedirs(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get(), text_encoder(tokenizer, end_id)
        name = f"{folder}/part-{task.partitionId():06d}"
        kind = np.min_scalar_type(encoder.tokenizer.get_vocab_size() - 1)
        endings, docs, tokens = ("ids", "docs", "ends"), 0, 0
        drafts = {x: f"{name}.{x}.{task.taskAttemptId()}" for x in endings}
        files = {x: open(draft, "wb") for x, draft in drafts.items()}
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, ends = encoder.encode(batch["text"].to_pylist())
            files["ids"].write(ids.astype(kind).tobytes())
            files["docs"].write(batch["doc_id"].fill_null(NO_ID).to_numpy().tobytes())
            files["ends"].write((ends + tokens).astype(np.uint64).tobytes())
            docs, tokens = docs + batch.num_rows, tokens + len(ids)
        for ending, file in files.items():
            file.close()
            os.replace(drafts[ending], f"{name}.{ending}")
        yield pa.RecordBatch.from_pydict(
            {"part": [task.partitionId()], "docs": [docs], "tokens": [tokens],
             "id_bytes": [kind.itemsize]},
            schema=pa.schema([(x, pa.int64()) for x in ("part", "docs", "tokens", "id_bytes")]))

    parts = sorted(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
                   .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .mapInArrow(write, "part long, docs long, tokens long, id_bytes long")
                   .collect())
    bases = accumulate((row["tokens"] for row in parts), initial=0)
    return [TokenPart(*row, base) for row, base in zip(parts, bases)]


def read_token_files(spark: SparkSession, folder: str, parts: list[TokenPart]) -> DataFrame:
    """Every document of token files: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers. Each task maps its part into memory.
    """
    folder = mounted(folder)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, id_bytes, base in (row for batch in batches
                                     for row in zip(*batch.to_pydict().values())):
            name = f"{folder}/part-{part:06d}"
            ids = np.memmap(f"{name}.ids", f"<u{id_bytes}", "r")
            ends = np.memmap(f"{name}.ends", np.uint64, "r").astype(np.int64)
            docs = np.memmap(f"{name}.docs", np.int64, "r")
            starts = np.concatenate([[0], ends[:-1]])
            for at in range(0, len(docs), 1000):
                some = slice(at, at + 1000)
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs[some], mask=docs[some] == NO_ID), pa.array(starts[some] + base),
                    pa.array([ids[a:b].astype("<u4").tobytes()
                              for a, b in zip(starts[some], ends[some])], pa.binary())], schema=schema)

    filled = [(part.part, part.id_bytes, part.base) for part in parts if part.docs]
    listed = spark.createDataFrame(filled, "part long, id_bytes long, base long")
    return (listed.repartition(max(1, len(filled)), "part")
            .mapInArrow(read, "doc_id long, start long, ids binary"))
