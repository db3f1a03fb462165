"""Removal of repeated byte strings against counting every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kilnworks.llm import repeated_strings
from kilnworks.llm.repeated_strings import remove_repeats
from tests.llm.conftest import prose


def by_counting(texts, length):
    times = Counter(text[at:at + length] for text in texts for at in range(len(text) - length + 1))
    for text in texts:
        covered = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if times[text[at:at + length]] > 1:
                covered[at:at + length] = b"\1" * length
        edges = [at for at in range(len(text) + 1)
                 if (at > 0 and covered[at - 1]) != (at < len(text) and covered[at])]
        yield (len(text), list(zip(edges[::2], edges[1::2])),
               bytes(byte for byte, gone in zip(text, covered) if not gone))


def outcome(docs, length):
    return sorted(((row["doc_id"], row["n_bytes"], [tuple(span) for span in row["removed"]], bytes(row["kept"]))
                   for row in remove_repeats(docs, length).collect()), key=str)


@pytest.mark.parametrize("length, part", [(2, 64), (9, 64), (200, 300), (200, 1 << 20)])
def test_equals_counting(spark, monkeypatch, length, part):
    """Spliced texts, runs of one letter and of a short pattern, copies, and texts cut in parts."""
    monkeypatch.setattr(repeated_strings, "SLICE", part)
    draw = random.Random(length)
    pool = ["".join(draw.choice("ab é") for _ in range(draw.randrange(5 * length))) for _ in range(30)]
    texts = ["", "a" * 3 * length, "ab" * length, "ab" * length]
    for _ in range(100):
        left, right = draw.choice(pool), draw.choice(pool)
        middle = draw.choice(["", "a" * draw.randrange(2 * length), "xyz" * draw.randrange(length)])
        texts.append(left[:draw.randrange(len(left) + 1)] + middle + right[draw.randrange(len(right) + 1):])
    rows = [*enumerate(texts), (None, None), (7, texts[7])]
    expected = by_counting([(text or "").encode() for _, text in rows], length)
    found = outcome(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), length)
    assert found == sorted(((doc_id, *row) for (doc_id, _), row in zip(rows, expected)), key=str)


def test_hot_passage(spark):
    """A third of the texts hold one passage between words of their own; the rest hold nothing twice."""
    passage = prose(1, 60)
    rows = [(i, f"{prose(2 * i + 5, 9)} {passage if i % 3 == 0 else prose(10_000 + i, 60)} {prose(2 * i + 6, 9)}")
            for i in range(900)]
    found = outcome(spark.createDataFrame(rows, "doc_id long, text string"), 200)
    assert sorted(found) == [(i, *row) for i, row in enumerate(by_counting([text.encode() for _, text in rows], 200))]
    assert all(len(removed) == (i % 3 == 0) for i, _, removed, _ in found)


def test_odd_rows(spark, odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    expected = by_counting([(row["text"] or "").encode() for row in rows if row["doc_id"] != 6], 200)
    got = [row for row in outcome(odd_docs, 200) if row[0] != 6]
    assert got == sorted(((row["doc_id"], *found) for row, found in zip(
        [row for row in rows if row["doc_id"] != 6], expected)), key=str)
    assert remove_repeats(no_docs).count() == 0
    with pytest.raises(ValueError, match="length"):
        remove_repeats(no_docs, 1)
