"""Tables that change in one step, against a list of rows that changes alike."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from kilnworks.operators.keyed import DuplicateKeyError
from kilnworks.sources import warehouse as wh

SCHEMA = T.StructType().add("id", "long").add("value", "long").add("day", "date").add("note", "string")
DAYS = ["2026-03-01", "2026-03-02", "2026-03-03"]


def frame(spark, rows):
    text = spark.createDataFrame(rows, "id long, value long, day string, note string")
    return text.withColumn("day", text["day"].cast("date"))


def stored(spark, path):
    return sorted((r.id, r.value, str(r.day), r.note) for r in wh.read(spark, path, SCHEMA).collect())


@pytest.mark.parametrize("partition", [["day"], []])
@pytest.mark.parametrize("plain", [True, False])
def test_changes_equal_those_of_a_list(spark, scratch, monkeypatch, partition, plain):
    monkeypatch.setattr(wh, "MOST_UPDATES", 2)
    draw, path, ids = random.Random(5), f"{scratch}/t", iter(range(1000))
    new = lambda count: [(next(ids), 0, draw.choice(DAYS), "n") for _ in range(count)]
    rows = new(6)
    if plain:
        frame(spark, rows).write.partitionBy(*partition).parquet(path)
    else:
        assert wh.ensure_table(spark, path, SCHEMA, partition) and stored(spark, path) == []
        wh.append(frame(spark, rows), path, partition)
    assert not wh.ensure_table(spark, path, SCHEMA, partition)
    for step in ["update", "append", "replace", "update", "update", "replace", "update", "rewrite", "append", "update"]:
        if step == "append":
            rows += (added := new(3))
            wh.append(frame(spark, added), path, partition)
        elif step == "update":
            values = {key: draw.randrange(100) for key in draw.sample(range(40), 25)}
            wh.update(spark.createDataFrame([*values.items(), (None, 1)], "id long, value long"), path, SCHEMA, "id",
                      ["value"])
            rows = [(key, values.get(key, value), *rest) for key, value, *rest in rows]
        elif step == "replace" and partition:
            gone, emptied = draw.sample(DAYS, 2)
            rows = [row for row in rows if row[2] not in (gone, emptied)]
            rows += (added := [(next(ids), 7, gone, "r")])
            wh.replace_partitions(frame(spark, added + [(999, 9, "2026-04-01", "other day")]), path, "day", [gone, emptied])
        elif step == "rewrite":
            rows = [row for row in rows if row[0] % 3]
            wh.rewrite(wh.read(spark, path, SCHEMA).where("id % 3 != 0"), path, SCHEMA, partition)
        assert stored(spark, path) == sorted(map(tuple, rows)), step
    assert wh.unused_parts(spark, path)


@pytest.mark.parametrize("step", ["_write_part", "write_text", "_commit"])
def test_a_stopped_change_changes_nothing(spark, scratch, monkeypatch, step):
    path, rows = f"{scratch}/t", [(1, 10, DAYS[0], "a"), (2, 20, DAYS[1], "b")]
    wh.append(frame(spark, rows), path, ["day"])
    real = getattr(wh, step)

    def stop(*args):
        if step == "_write_part":
            real(*args)
        raise RuntimeError("stopped")

    changes = {
        "append": lambda: wh.append(frame(spark, rows), path, ["day"]),
        "replace": lambda: wh.replace_partitions(frame(spark, []), path, "day", DAYS),
        "rewrite": lambda: wh.rewrite(frame(spark, rows[:1]), path, SCHEMA, ["day"]),
        "update": lambda: wh.update(spark.createDataFrame([(1, 5)], "id long, value long"), path, SCHEMA, "id", ["value"]),
    }
    with monkeypatch.context() as patched:
        patched.setattr(wh, step, stop)
        for change in changes.values():
            with pytest.raises(RuntimeError, match="stopped"):
                change()
            assert stored(spark, path) == sorted(rows)
    changes["update"]()
    changes["append"]()
    assert stored(spark, path) == sorted([(1, 5, DAYS[0], "a"), *rows, rows[1]])


def test_repeated_keys_and_other_writers(spark, scratch):
    path = f"{scratch}/t"
    wh.append(frame(spark, [(1, 10, DAYS[0], "a")]), path)
    twice = spark.createDataFrame([(1, 5), (1, 6)], "id long, value long")
    with pytest.raises(DuplicateKeyError):
        wh.update(twice, path, SCHEMA, "id", ["value"])
    before = wh.current_version(spark, path)
    wh.append(frame(spark, [(2, 10, DAYS[0], "a")]), path)
    with pytest.raises(wh.ConcurrentWriteError):
        wh._commit(spark, path, before)
    assert [row[:2] for row in stored(spark, path)] == [(1, 10), (2, 10)]
