"""Quality rules whose limits follow the corpus instead of fixed cutoffs.

Every text is measured once. A mergeable quantile sketch (KLL) per language and
source then says what is usual there, and a document is dropped when one of its
shares lies far above the usual range of its own group.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnworks.llm.common import checkpointed, per_text

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: The least distance between a group's usual range and its limit, per share. It keeps
#: a group in which nearly all documents are alike from rejecting the first one that
#: differs a little; one line of three that repeats is ordinary in a short text.
LEAST_MARGINS = {
    "symbol_share": 0.02,
    "capital_share": 0.05,
    "dup_line_share": 0.35,
    "repeat_share": 0.3,
}

#: The median, the upper quartile, and the ranks up to which a usual range may reach.
RANKS = (0.5, 0.75, 0.8, 0.85, 0.9, 0.95, 0.99)

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, n_lines long, n_capitals long")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    inside = bytearray(len(words))
    for start, window in enumerate(windows):
        if times[window] > 1:
            inside[start:start + 3] = b"\1\1\1"
    return sum(inside)


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all 0 for a null or empty one."""
    if not text:
        return (0,) * 7
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words),
            len(text.translate(None, SPACES).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words),
            len(lines),
            len(text) - len(text.translate(None, CAPITALS)))


def measure(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: its counts, its shares and whether it fails the base rules."""
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    counted = docs.select("doc_id", "lang", "source",
                          per_text(text_counts, COUNTS)("text").alias("c"))
    return counted.select("doc_id", "lang", "source", "c.*").withColumns({
        "base_failed": (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
    })


def group_limits(measured: DataFrame, min_group: int = 200, spread: float = 2.0) -> DataFrame:
    """The highest accepted shares per (lang, source).

    A group's usual range ends at its upper quartile at first. The limit lies above that
    end by ``spread`` times its distance from the median, or by the least margin. Each
    further quantile of ``RANKS`` that is within the limit becomes the new end and moves
    the limit; one far above it, as where a tenth of a group is junk, doesn't. Groups of fewer than ``min_group`` documents take the limits of
    their language, and languages as small as that those of the whole corpus:
    the groups' sketches are merged for these, no document is read again.
    """
    def limit(sketch, share):
        at = F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, RANKS)))
        above = lambda end: end + F.greatest(spread * (end - at[0]), F.lit(LEAST_MARGINS[share]))
        return F.aggregate(F.slice(at, 3, len(RANKS)), at[1],
                           lambda end, value: F.when(value <= above(end), value).otherwise(end), above)

    merged = lambda: [F.sum("n").alias("n"),
                      *(F.kll_merge_agg_double(s).alias(s) for s in LEAST_MARGINS)]
    limits = lambda df, *keys: df.select(
        *keys, "n", *(limit(F.col(s), s).alias(s) for s in LEAST_MARGINS))

    groups = checkpointed(measured.filter(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(s).alias(s) for s in LEAST_MARGINS)))
    corpus = limits(groups.groupBy().agg(*merged()).filter("n > 0")).first()
    langs = limits(groups.groupBy("lang").agg(*merged()), "lang").alias("l")
    own = limits(groups, "lang", "source").alias("g")
    pick = lambda s: (F.when(F.col("g.n") >= min_group, F.col(f"g.{s}"))
                      .when(F.col("l.n") >= min_group, F.col(f"l.{s}"))
                      .otherwise(F.lit(corpus[s] if corpus else None).cast("double")))
    return own.join(langs, F.col("g.lang").eqNullSafe(F.col("l.lang"))).select(
        "g.lang", "g.source", *(pick(s).alias(f"max_{s}") for s in LEAST_MARGINS))


def apply_quality_rules(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                        min_group: int = 200, spread: float = 2.0) -> DataFrame:
    """Judge every document by the base rules and by the limits of its language and source.

    Takes ``doc_id, text, lang, source`` (other columns are ignored) and returns one
    row per document: the counts, the shares, ``base_failed`` and ``kept``. Null and
    empty texts have no words and fail the base rules. Null languages and sources
    form groups of their own. Repeated rows are judged one by one, alike.
    """
    measured = checkpointed(measure(docs, min_words, max_repeat_percent))
    limits = group_limits(measured, min_group, spread).alias("limits")
    joined = measured.alias("docs").join(
        limits, F.col("docs.lang").eqNullSafe(F.col("limits.lang"))
        & F.col("docs.source").eqNullSafe(F.col("limits.source")), "left")
    usual = F.lit(True)
    for share in LEAST_MARGINS:
        usual &= F.col(share) <= F.col(f"max_{share}")
    return joined.select("docs.*", (~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
                         .alias("kept"))
