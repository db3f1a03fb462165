"""Conversations repaired with the fewest edits: one user turn, one assistant turn, and so on.

A conversation is a path through a graph whose nodes say which role came last. Every edit
is an edge with one integer as its weight: the high digits are the cost, and each turn has
two low digits of its own for the letters of its edits, filled up with zeros. The smallest
sum is therefore the cheapest repair and, among equally cheap ones, the one whose letters
come first.

Long conversations are dealt out in parts. A part says what each way through it costs;
these few numbers are chained, and every part then takes the way that fits the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnworks.llm.common import checkpointed

#: Nodes of the graph: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NODES = (START, SYSTEM, USER, ASSISTANT)
#: Edits in the order of their letters, which is also that of their digits from 1 on.
LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
DIGIT = 3
#: What may follow a node besides a system turn at the start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: How many turns must be inserted when a conversation ends at a node.
CLOSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
UNREACHABLE = 1 << 40
FAULTS = ("blank", "duplicate", "truncated")


def edits(node: int, initial: str, fault: str | None) -> Iterator[tuple[int, int, int]]:
    """The edits of one turn after ``node``: digit, cost and the node they lead to."""
    yield DELETE, DELETE_COST, node
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        yield REROLE, REROLE_COST + extra, NEXT[node]
        if KEPT.get(initial) == NEXT[node] or (node, initial) == (START, "s"):
            yield KEEP, extra, KEPT[initial]


def edges(initial: str, fault: str | None) -> list[tuple[int, int, int, int]]:
    """All ways past a turn, with or without an inserted one before it: from, cost, digits, to."""
    found = []
    for node in NODES:
        found += [(node, cost, digit << DIGIT, to) for digit, cost, to in edits(node, initial, fault)]
        found += [(node, INSERT_COST + cost, INSERT << DIGIT | digit, to)
                  for digit, cost, to in edits(NEXT[node], initial, fault)]
    return found


EDGES = {(initial, fault): edges(initial, fault) for initial in ("s", "u", "a", "") for fault in (None, *FAULTS)}


def lightest(turns: list[tuple[str, str | None]], start: int) -> dict[int, int]:
    """The weight of the lightest path from ``start`` over ``turns`` (initial, fault) to each node."""
    width = 2 * DIGIT * len(turns)
    weights = {start: 0}
    for at, turn in enumerate(turns, 1):
        place, reached = width - 2 * DIGIT * at, {}
        for node, cost, digits, to in EDGES[turn]:
            if node in weights:
                weight = weights[node] + (cost << width) + (digits << place)
                if to not in reached or weight < reached[to]:
                    reached[to] = weight
        weights = reached
    return weights


def ways(turns: list[tuple[str, str | None]]) -> list[int]:
    """For each pair of nodes, four times the cost of the lightest path between them, plus
    the rank of its letters among the paths from the same node."""
    width, found = 2 * DIGIT * len(turns), []
    for start in NODES:
        weights = lightest(turns, start)
        letters = sorted(weight & (1 << width) - 1 for weight in weights.values())
        found += [(weights[node] >> width) * 4 + letters.index(weights[node] & (1 << width) - 1)
                  if node in weights else UNREACHABLE for node in NODES]
    return found


def chained(parts: list[list[int]]) -> list[tuple[int, int]]:
    """The nodes where the best repair enters and leaves each part of a conversation."""
    rest, after = [4 * INSERT_COST * CLOSING[node] for node in NODES], []
    for part in reversed(parts):
        after.append(rest)
        rest = [min(way + cost for way, cost in zip(part[4 * node:4 * node + 4], rest)) & ~3 for node in NODES]
    node, found = START, []
    for part, rest in zip(parts, reversed(after)):
        leave = min(NODES, key=lambda to: part[4 * node + to] + rest[to])
        found.append((node, leave))
        node = leave
    return found


def repaired(turns: list[dict], enter: int, leave: int, last: bool) -> dict:
    """The repaired turns of a part, the letters of its edits and their cost."""
    known = [(turn["initial"] if turn["initial"] in KEPT else "", turn["fault"]) for turn in turns]
    width = 2 * DIGIT * len(turns)
    weight, node, kept, audit = lightest(known, enter)[leave], enter, [], ""

    def add(text: str) -> None:
        nonlocal node
        node = NEXT[node]
        kept.append({"role": ROLES[node], "text": text})

    for at, turn in enumerate(turns, 1):
        digits = weight >> width - 2 * DIGIT * at & (1 << 2 * DIGIT) - 1
        for digit in (digits >> DIGIT, digits & (1 << DIGIT) - 1):
            audit += LETTERS[digit].strip()
            if digit == INSERT:
                add("")
            elif digit == REROLE:
                add(turn["text"])
            elif digit == KEEP:
                node = KEPT[turn["initial"]]
                kept.append({"role": turn["role"], "text": turn["text"]})
    closing = CLOSING[leave] if last else 0
    for _ in range(closing):
        add("")
    return {"turns": kept, "audit": audit + "I" * closing, "cost": (weight >> width) + INSERT_COST * closing}


def mark_faults(turns: DataFrame) -> DataFrame:
    """Turns with ``fault``: ``blank`` (no word), ``duplicate`` (role and text came before in the
    conversation), ``truncated`` (doesn't end with a mark), whichever fits first, or null."""
    seen = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("turn")
    return turns.withColumn("copy", F.row_number().over(seen)).withColumn("fault", F.expr(r"""
        CASE WHEN NOT text RLIKE '[^\\x20\\x09-\\x0D]' THEN 'blank' WHEN copy > 1 THEN 'duplicate'
             WHEN NOT text RLIKE '[.!?][\\x20\\x09-\\x0D]*\\z' THEN 'truncated' END""")).drop("copy")


def cut_parts(turns: DataFrame, part_turns: int, part_chars: int = 1 << 23) -> DataFrame:
    """Conversations in order, in parts of bounded size: ``conv_id, part, turns, ways``."""
    turn = pa.struct([(name, pa.string()) for name in ("role", "text", "initial", "fault")])
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("turns", pa.list_(turn)),
                        ("ways", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        conversation, held, size, done = None, [], 0, []

        def close() -> None:
            nonlocal number, held, size
            if held:
                done.append((conversation, number, held, ways(
                    [(x["initial"] if x["initial"] in KEPT else "", x["fault"]) for x in held])))
            number, held, size = number + 1, [], 0

        def batch_of() -> pa.RecordBatch:
            columns = zip(*done)
            return pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)

        for batch in batches:
            for row in batch.to_pylist():
                if row["conv_id"] != conversation or len(held) >= part_turns or size >= part_chars:
                    close()
                conversation = row["conv_id"]
                held.append({name: row[name] for name in ("role", "text", "fault")} | {"initial": row["role"][:1]})
                size += len(row["text"])
            if done:
                yield batch_of()
                done.clear()
        close()
        if done:
            yield batch_of()

    fields = "role: string, text: string, initial: string, fault: string"
    return (turns.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text", "fault")
            .mapInArrow(run, f"conv_id long, part long, turns array<struct<{fields}>>, ways array<long>"))


def repair_conversations(turns: DataFrame, part_turns: int = 1000) -> DataFrame:
    """Repair every conversation of ``conv_id, turn, role, text`` so that user and assistant alternate.

    An optional system turn comes first, then a user turn, an assistant turn, and so on to
    an assistant turn. Turns may be kept, given the role that fits (cost 3), deleted (4) or
    inserted without text (3); leaving a truncated one costs 3. Blank and duplicate turns
    are deleted. A role counts by its initial; other roles than system, user and assistant
    can't be kept. Null roles and texts count as one space. Null turn numbers come first,
    turns of one number in order of role and text; a null ``conv_id`` is one conversation.

    Returns the parts of every conversation (one for up to ``part_turns`` turns), which
    follow one another by ``part``: ``conv_id, part, turns`` (the repaired ``role, text``),
    ``audit`` (a letter for each edit: Delete, Insert, Keep, Rerole), ``cost``, the numbers
    of ``blank``, ``duplicate`` and ``truncated`` turns found, and ``illegal``, how often a
    role couldn't follow the one before.
    """
    space = F.lit(" ")
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    parts = checkpointed(cut_parts(mark_faults(turns), part_turns))
    route = F.arrow_udf(lambda ways: pa.array(
        [[{"enter": enter, "leave": leave} for enter, leave in chained(way)] for way in ways.to_pylist()],
        pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32())]))), "array<struct<enter: int, leave: int>>")
    chain = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "part", "ways", F.element_at("turns", -1)["initial"].alias("initial")))).alias("chain"))
    planned = chain.withColumn("route", route("chain.ways")).select(
        F.posexplode(F.arrays_zip("chain", "route")).alias("at", "x"), F.size("chain").alias("of"),
        F.when(F.col("at") > 0, F.get("chain.initial", F.col("at") - 1)).alias("before")).select(
        F.col("x.chain.part").alias("part"), "x.route.*", (F.col("at") + 1 == F.col("of")).alias("last"), "before")
    result = "turns array<struct<role: string, text: string>>, audit string, cost long"
    kind = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                      ("audit", pa.string()), ("cost", pa.int64())])
    repair = F.arrow_udf(lambda *columns: pa.array(
        [repaired(*row) for row in zip(*(column.to_pylist() for column in columns))], kind), result)
    pairs = F.arrays_zip(F.concat(F.array("before"), "turns.initial").alias("a"), F.col("turns.initial").alias("b"))
    illegal = F.size(F.filter(pairs, lambda pair: pair["a"].isNotNull() & pair["b"].isNotNull() & ~F.concat(
        pair["a"], pair["b"]).isin("su", "ua", "au"))).cast("long")
    return parts.join(planned, "part").select(
        "conv_id", "part", repair("turns", "enter", "leave", "last").alias("repair"), illegal.alias("illegal"),
        *(F.size(F.filter("turns.fault", F.lit(name).__eq__)).cast("long").alias(name) for name in FAULTS)
    ).select("conv_id", "part", "repair.*", *FAULTS, "illegal")


def digest_conversations(parts: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the newline-joined ``role:text`` of all turns of a conversation.

    ``parts`` are those of :func:`repair_conversations`. They pass by in order, so no
    conversation is held as a whole.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, current, empty = None, None, True
        for batch in batches:
            ids, digests = [], []
            for conversation, lines in zip(*batch.to_pydict().values()):
                if digest is None or conversation != current:
                    if digest:
                        ids.append(current)
                        digests.append(digest.hexdigest())
                    digest, current, empty = hashlib.sha256(), conversation, True
                if lines is not None:
                    digest.update((lines if empty else f"\n{lines}").encode())
                    empty = False
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], schema=schema)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], schema=schema)

    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")
    return (parts.select("conv_id", "part", F.when(F.size("turns") > 0, lines).alias("lines"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "lines")
            .mapInArrow(run, "conv_id long, sha256 string"))
