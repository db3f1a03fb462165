"""Near-duplicates, token files, packing, shards, the language model and the pipeline."""

from __future__ import annotations

import math
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kilnworks.operators.components import connected_components
from kilnworks.llm.near_duplicates import near_duplicates
from kilnworks.llm.packing import pack_documents
from kilnworks.llm.sharding import shard_by_bytes
from kilnworks.llm.tokens import read_token_files, write_token_files
from tests.llm.conftest import prose


def test_components(spark):
    """A long chain, a cycle, a hub, a link of an id with itself and repeats."""
    links = ([(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (102, 100), (100, 101)]
             + [(200, i) for i in range(201, 260)] + [(300, 300)])
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == ({i: 0 for i in range(1, 41)} | {101: 100, 102: 100}
                     | {i: 200 for i in range(201, 260)})


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_brute_force(rows, size):
    root = {i: i for i, _ in rows}
    find = lambda i: i if root[i] == i else find(root[i])
    sets = [(i, shingles(text, size)) for i, text in rows]
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 5 * len(a & b) >= 4 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def test_near_duplicates_equal_brute_force(spark):
    """Copies of made-up texts with 0 to 12 changed words, short texts, and a text held by a third."""
    rows = []
    for group in range(25):
        words = prose(group, 150).split()
        for copy in range(6):
            changed = list(words)
            for place in range(copy * 2):
                changed[(place * 37 + copy) % 150] = f"new{copy}{place}"
            rows.append((len(rows) * 7 % 1009, " ".join(changed)))
    rows += [(2000 + i, prose(5, 150).upper()) for i in range(80)]
    rows += [(3000, "a b"), (3001, "A  b\n"), (3002, "a b c"), (3003, None), (3004, " "), (3005, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (4, 5):
        expected = groups_by_brute_force(rows, size)
        found = near_duplicates(docs, size).collect()
        assert {row["doc_id"]: row["component_id"] for row in found} == expected
        assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in found)
        assert {row["doc_id"]: row["n_shingles"] for row in found} == {
            i: len(shingles(text, size)) for i, text in rows}


def test_near_duplicates_in_a_large_family(spark):
    """Texts that share a long passage lie just under 80 %; 30 pairs share three words more."""
    named = lambda name, count: " ".join(f"{name}x{place}" for place in range(count))
    passage = named("all", 273)
    rows = [(i, f"{passage} {named(f'pair{i // 2}', 3)} {named(f'own{i}', 33)}" if i < 60
             else f"{passage} {named(f'own{i}', 36)}") for i in range(1500)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4)
    assert {row["doc_id"]: row["component_id"] for row in found.filter("not kept").collect()} == {
        i: i - 1 for i in range(1, 60, 2)}


def test_near_duplicates_on_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == 11 and {r["doc_id"] for r in rows if not r["kept"]} == {8}
    assert near_duplicates(no_docs).count() == 0


def plain_ids(vocabulary, docs):
    encoder = Tokenizer.from_file(vocabulary)
    return {(row["doc_id"], row["text"]): encoder.encode(row["text"] or "", add_special_tokens=False).ids + [2]
            for row in docs.collect()}


def test_token_files_round_trip(spark, scratch, vocabulary, odd_docs, no_docs):
    parts = write_token_files(odd_docs, f"{scratch}/tokens", vocabulary, 2)
    found = read_token_files(spark, f"{scratch}/tokens", parts).collect()
    expected = plain_ids(vocabulary, odd_docs)
    got = [(row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in found]
    assert sorted(got, key=str) == sorted(
        [(row[0], expected[row[0], row[1]]) for row in odd_docs.select("doc_id", "text").collect()], key=str)
    in_order, place = sorted(found, key=lambda row: row["start"]), 0
    for row in in_order:
        assert row["start"] == place
        place += len(row["ids"]) // 4
    assert [row["doc_id"] for row in in_order] == [None, 1, 2, 3, 4, 5, 6, 7, 7, 8, 9]
    none = write_token_files(no_docs, f"{scratch}/none", vocabulary, 2)
    assert read_token_files(spark, f"{scratch}/none", none).count() == 0
    with pytest.raises(ValueError, match="mounted"):
        write_token_files(no_docs, "store://bucket/tokens", vocabulary, 2)


@pytest.mark.parametrize("most_open", [3, 4096])
def test_packing_keeps_every_id_once(spark, vocabulary, most_open):
    rows = [(i, prose(i, i * 13 % 300)) for i in range(400)] + [(400, None), (401, prose(401, 9000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = pack_documents(docs, vocabulary, 2, size=512, most_open=most_open).collect()
    found, windows = defaultdict(list), defaultdict(list)
    for row in sorted(pieces, key=lambda row: row["start"]):
        assert row["start"] == len(found[row["doc_id"]])
        found[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
        windows[row["sequence_id"]].append((row["offset"], len(row["ids"]) // 4))
    assert {(i, text): found[i] for i, text in rows} == plain_ids(vocabulary, docs)
    assert all(row["doc_tokens"] == len(found[row["doc_id"]]) for row in pieces)
    fills = []
    for window in windows.values():
        place = 0
        for offset, length in sorted(window):
            assert offset == place
            place += length
        fills.append(place)
    assert max(fills) == 512 and sum(fill < 512 for fill in fills) <= (1 if most_open == 4096 else len(fills) // 4)


def test_packing_odd_rows(odd_docs, no_docs, vocabulary):
    assert pack_documents(odd_docs, vocabulary, 2).filter("start = 0").count() == 11
    assert pack_documents(no_docs, vocabulary, 2).count() == 0


def test_shards(spark, odd_docs, no_docs):
    """A third of the rows hold one text, which more than one shard has to share."""
    rows = [(i, prose(5, 40) if i % 3 == 0 else prose(i, i % 90)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shard_by_bytes(docs, 8).collect()
    sizes, slots = Counter(), defaultdict(list)
    for row in found:
        text = (rows[row["doc_id"]][1] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert len(found) == 6000 and set(sizes) == set(range(8))
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    assert shard_by_bytes(odd_docs, 3).count() == 11
    assert shard_by_bytes(no_docs, 3).count() == 0
    plan = shard_by_bytes(docs, 8)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_pipeline_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
    pieces = corpus_pipeline.run(spark, folder)
    assert 0 < pieces.select("doc_id").distinct().count() < docs.count()
