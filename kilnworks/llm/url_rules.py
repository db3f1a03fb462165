"""Allow and block rules for urls, matched by one sorted sweep.

A host is written backwards by label (``www.example.com`` becomes
``com.example.www.``), so all subdomains of a rule's host lie in one interval of
the sorted urls. Urls and rules are dealt to ranges of that order and each range is
swept once, with a stack of the rules whose intervals are open.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnworks.llm.common import bounded_sample, per_text

JUDGED = pa.schema([("page_id", pa.int64()), ("host", pa.string()), ("path", pa.string()),
                    ("rule", pa.string()), ("verdict", pa.string())])


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: what follows the first ``://`` up to ``/``, ``?`` or ``#``, and from
    there up to ``?`` or ``#``. Both are empty for null and for texts without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    part = lambda group: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def host_key(host: Column) -> Column:
    """The labels of a host backwards, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class RuleStack:
    """The rules whose intervals hold the current key, outermost first."""

    def __init__(self):
        self.open: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def move_to(self, key: str) -> None:
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.move_to(key)
        if not self.open or self.open[-1][0] != key:
            self.open.append((key, {}))
        paths = self.open[-1][1]
        paths[path] = min(paths.get(path, (rule, verdict)), (rule, verdict), key=lambda x: x[1] == "allow")

    def longest(self, path: str) -> tuple[str | None, str | None]:
        """The longest open rule whose path begins ``path``; of equals, that of the longer host."""
        best: tuple[str | None, str | None] = (None, None)
        for _, paths in reversed(self.open):
            for size in sorted({len(p) for p in paths if len(p) <= len(path)}, reverse=True):
                found = paths.get(path[:size])
                if found and (best[0] is None or len(found[0]) > len(best[0])):
                    best = found
        return best


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow",
               ranges: int | None = None) -> DataFrame:
    """Judge every row of ``page_id, url`` by the longest rule of ``host, path, verdict`` that fits.

    A rule fits its host and all subdomains if the url's path starts with the rule's.
    Returns ``page_id, host, path, rule, verdict``; urls that no rule fits, null urls
    among them, have a null rule and the verdict ``otherwise``. If one rule is listed
    with both verdicts, it blocks. Null hosts and paths of rules count as empty.

    Pages of one host are spread over ranges by a hash of their id; a rule goes to
    every range that its interval meets.
    """
    spark = pages.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(F.col("url"))
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("key", host_key(F.col("host")))
            .withColumn("order", F.concat("key", F.lit("\0"), F.hex(F.xxhash64("page_id")))))
    sample = sorted(row[0] for row in bounded_sample(urls, 50 * ranges, "page_id").select("order").collect())
    bounds = [x.encode() for x in sample[50::50]]
    range_of = per_text(lambda order: (bisect_right(bounds, order),), "range int")

    listed = rules.select(F.coalesce("host", F.lit("")).alias("host"),
                          F.coalesce("path", F.lit("")).alias("path"), "verdict")
    intervals = listed.withColumn("key", host_key(F.lower("host"))).withColumn(
        "end", F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/")))
    events = urls.select(range_of("order")["range"].alias("range"), "order", "key", F.lit(1).alias("kind"),
                         "page_id", "host", "path", F.lit(None).cast("string").alias("verdict")).union(
        intervals.select(F.explode(F.sequence(range_of("key")["range"], range_of("end")["range"])),
                         "key", "key", F.lit(0), F.lit(None).cast("long"), "host", "path", "verdict"))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack, current = RuleStack(), None
        for batch in batches:
            out = []
            for number, _, key, kind, page_id, host, path, verdict in zip(
                    *(column.to_pylist() for column in batch.columns)):
                if number != current:
                    stack, current = RuleStack(), number
                if kind == 0:
                    stack.add(key, path, host + path, verdict)
                else:
                    stack.move_to(key)
                    rule, verdict = stack.longest(path)
                    out.append((page_id, host, path, rule, verdict or otherwise))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, f.type) for x, f in zip(zip(*out), JUDGED)], schema=JUDGED)

    return (events.repartition(ranges, "range").sortWithinPartitions("range", "order", "kind")
            .mapInArrow(sweep, "page_id long, host string, path string, rule string, verdict string"))
