"""Tokenizer alignment against comparing the byte ranges of all tokens of a text."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kilnworks.llm.alignment import align_tokens, rate_links
from tests.llm.conftest import prose

BITS = ["a", "it's", " ", "  ", "\n", "\t", " \n", "é", "中文", "▁", "<|endoftext|>", "<0x41>", "<s>", "\x00", " ",
        " ", "12,5", "...", "\r\n", "naïve", "𝒳", "word", "\x1c", "\x85", "ﬁ", "</s>", " ▁▁"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(parts):
    ends = [*accumulate(map(len, parts))]
    return list(zip([0, *ends], ends))


def by_ranges(text, bytewise, pieces):
    """Ids of both sides, groups and links of one text."""
    a, b = bytewise.encode(f" {text}", add_special_tokens=False), pieces.encode(text)
    b_parts = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
               else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(b_parts) != f" {text}".encode():
        return [], [], "", []
    # Each letter of a byte-level token stands for one byte.
    a_spans, b_spans = spans(a.tokens), spans(b_parts)
    groups, start = [], 0
    for cut in sorted({end for _, end in a_spans} & {end for _, end in b_spans}):
        groups.append("|".join(",".join(str(i) for i, (_, end) in zip(ids, places) if start < end <= cut)
                               for ids, places in ((a.ids, a_spans), (b, b_spans))))
        start = cut
    links = [(x, y) for x, (s, e) in zip(a.ids, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
    return a.ids, b, ";".join(groups), links


@pytest.mark.parametrize("held", [50, 4_000_000])
def test_equals_comparing_ranges(spark, files, held):
    draw = random.Random(4)
    texts = ["".join(draw.choice(BITS) for _ in range(draw.randrange(9))) for _ in range(400)]
    rows = [*enumerate([*texts, prose(3, 50), prose(3, 50), "The naïve café, isn't it?"]), (None, None), (1, texts[1])]
    bytewise, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    bytewise.encode_special_tokens = True
    expected = [by_ranges(text or "", bytewise, pieces) for _, text in rows]
    docs, most = Counter(link for *_, links in expected for link in set(links)), defaultdict(int)
    for (a, _), times in docs.items():
        most[a] = max(most[a], times)
    found = rate_links(align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *files), held).collect()
    assert sorted(map(tuple, found), key=str) == sorted((
        (doc_id, len(a), len(b), len(groups.split(";")) if groups else 0, groups, len(links),
         sum(docs[link] == most[link[0]] for link in links), sum(docs[link] for link in links))
        for (doc_id, _), (a, b, groups, links) in zip(rows, expected)), key=str)


def test_odd_rows(odd_docs, no_docs, files):
    found = rate_links(align_tokens(odd_docs, *files)).collect()
    assert len(found) == 11
    assert {row["doc_id"] for row in found if not row["n_a"]} == {1, 2}
    assert rate_links(align_tokens(no_docs, *files)).count() == 0
