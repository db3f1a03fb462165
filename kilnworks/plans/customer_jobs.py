"""Customer scoring jobs that change the ``customers`` table.

``customers`` is a path table with one row per ``user_id``. Updates write only
the changed scores beside the table, in one step, so a failed write changes
nothing. Scores come from the default formula unless a model is supplied.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnworks.functions.scoring import DEFAULT_SEED
from kilnworks.operators import replies as rep
from kilnworks.operators import requests as req
from kilnworks.operators.common import EmptyResultError, fill_defaults
from kilnworks.operators.components import connected_components
from kilnworks.operators.keyed import DuplicateKeyError
from kilnworks.operators.scoring import score_batches, score_columns
from kilnworks.schemas import CUSTOMERS
from kilnworks.session import scratch_path
from kilnworks.sources import warehouse as wh

COLUMNS = [f.name for f in CUSTOMERS.fields]
SCORE_COLUMNS = ["credit_score", "grade"]


class RejectedBatchError(ValueError):
    """Raised when request batches are rejected and rejects are not quarantined."""


class NoScoresError(EmptyResultError):
    """Raised when a job that must store scores has none."""


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def create_customers_table(spark: SparkSession, target: str) -> bool:
    """Create ``customers`` at ``target`` unless it exists (rows are kept)."""
    return wh.ensure_table(spark, target, CUSTOMERS)


def read_customers(spark: SparkSession, target: str) -> DataFrame:
    """The customers table in its declared columns."""
    return wh.read(spark, target, CUSTOMERS)


def write_customers(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Replace the whole table with ``rows`` (which may read the table)."""
    wh.rewrite(rows, target, CUSTOMERS)


def append_customers(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Append customer rows."""
    wh.append(rows.select(*COLUMNS), target)


def apply_updates(spark: SparkSession, target: str, updates: DataFrame,
                  check_unique: bool = True) -> None:
    """Set credit_score and grade of customers whose user_id is in ``updates``."""
    wh.update(updates, target, CUSTOMERS, "user_id", SCORE_COLUMNS, check_unique)


def _quarantine(df: DataFrame, path: str | None) -> None:
    # The quarantine holds the rejects of the latest run, so reruns do not pile up copies.
    if path:
        df.write.mode("overwrite").parquet(path)


def _score(rows: DataFrame, seed: int, model: Callable[[pd.DataFrame], pd.DataFrame] | None,
           answers: str | None = None) -> DataFrame:
    """(user_id, credit_score, grade) for validated rows, by formula or model."""
    return score_batches(rows.select("user_id", "income", "loan_amt"), model, seed, answers=answers)


def pending_inputs(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pending customers (no score) into scorable rows and rejects with reason."""
    pending = customers.where(F.col("credit_score").isNull())
    ready = F.col("income").isNotNull() & F.col("loan_amt").isNotNull()
    reason = F.concat_ws(", ", F.when(F.col("income").isNull(), F.lit("income missing")),
                         F.when(F.col("loan_amt").isNull(), F.lit("loan_amt missing")))
    return pending.where(ready), pending.where(~ready).withColumn("reason", reason)


def score_pending(spark: SparkSession, target: str, seed: int = DEFAULT_SEED,
                  quarantine: str | None = None,
                  model: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                  answers: str | None = None) -> DataFrame:
    """Score customers without a score and write score and grade back by key.

    Pending rows missing income or loan amount are left unscored (and written
    to ``quarantine`` with the reason). Nothing pending changes nothing, so a
    second run is a no-op. A model's answers are logged in the shared folder
    ``answers`` (by default a fresh one), so that no call is made twice. Returns
    the table after the job.
    """
    customers = read_customers(spark, target)
    ready, rejects = pending_inputs(customers)
    _quarantine(rejects.select("user_id", "income", "loan_amt", "reason"), quarantine)
    if ready.isEmpty():
        return customers
    if model is not None and answers is None:
        answers = scratch_path(spark, "model-answers")
    apply_updates(spark, target, _score(ready, seed, model, answers), check_unique=model is not None)
    return read_customers(spark, target)


def rescore_all_customers(spark: SparkSession, target: str, seed: int = DEFAULT_SEED
                          ) -> DataFrame:
    """Recompute score and grade for every customer with income and loan amount,
    overwriting stored scores; other rows keep theirs. Returns the table."""
    customers = read_customers(spark, target)
    ready = customers.where(F.col("income").isNotNull() & F.col("loan_amt").isNotNull())
    scores = _score(ready, seed, None)
    apply_updates(spark, target, scores, check_unique=False)
    return read_customers(spark, target)


def check_source_keys(source: DataFrame) -> None:
    """Fail when the source has a NULL or repeated user_id."""
    bad = source.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("user_id").isNull() | (F.col("_n") > 1)).limit(5).collect()
    if bad:
        keys = ", ".join(repr(r["user_id"]) for r in bad)
        raise DuplicateKeyError(f"source user_id is NULL or repeated: {keys}")


def reload_customers(spark: SparkSession, source: DataFrame, target: str,
                     now: _dt.datetime | None = None) -> DataFrame:
    """Empty ``customers`` and load ``(user_id, income, loan_amt)`` from
    ``source`` unscored, all stamped with one load instant.

    The keys are checked before anything is written; the source may be the
    target itself. The table is written once and replaced in one step. Returns
    the table after the reload.
    """
    check_source_keys(source)
    now = now or now_utc()
    rows = fill_defaults(source.select("user_id", "income", "loan_amt"), CUSTOMERS, now)
    write_customers(spark, rows, target)
    return read_customers(spark, target)


def reload_and_score_customers(spark: SparkSession, source: DataFrame, target: str,
                               seed: int = DEFAULT_SEED, quarantine: str | None = None,
                               now: _dt.datetime | None = None) -> DataFrame:
    """The daily run as first scheduled: reload customers unscored from
    ``source``, then score every loaded row that has income and loan amount.
    The reload instant is kept; rows missing a field stay unscored."""
    reload_customers(spark, source, target, now)
    return score_pending(spark, target, seed, quarantine)


def apply_score_replies(spark: SparkSession, replies: DataFrame, target: str,
                        quarantine: str | None = None) -> DataFrame:
    """Apply the scoring service's replies to customers by key.

    Failed replies and invalid elements go to ``quarantine`` with reasons.
    Per user_id the valid element of the latest reply wins (then larger
    batch_id, then the later element); unknown keys are ignored. Returns the
    table after the update.
    """
    decoded = rep.decode_replies(replies)
    _quarantine(decoded.where(F.col("reason").isNotNull()), quarantine)
    winners = rep.latest_scores(decoded.where(F.col("reason").isNull()))
    apply_updates(spark, target, winners, check_unique=False)
    return read_customers(spark, target)


# -- scoring and inserting request batches ------------------------------------------

def decide_in_order(pairs: DataFrame, task_pairs: int = 100_000) -> DataFrame:
    """Accept batches in ascending order unless an accepted one holds one of their keys.

    ``pairs`` are the distinct ``batch_id, user_id`` of all candidates; returns
    ``batch_id, accepted``. First every batch that is the earliest of all its keys is
    accepted, which rejects those that share a key with it; in practice this decides
    nearly all. The others fall into groups that share no key with each other. Each group
    of up to ``task_pairs`` pairs is decided in one task, and larger ones go round again.
    """
    def in_order(group: pd.DataFrame) -> pd.DataFrame:
        taken, verdicts = set(), []
        for batch, keys in group.groupby("batch_id")["user_id"]:
            free = taken.isdisjoint(keys)
            verdicts.append((batch, free))
            if free:
                taken.update(keys)
        return pd.DataFrame(verdicts, columns=["batch_id", "accepted"])

    decided = None
    while True:
        first = pairs.groupBy("user_id").agg(F.min("batch_id").alias("first"))
        owned = pairs.join(first, "user_id").groupBy("batch_id").agg(
            F.bool_and(F.col("first") == F.col("batch_id")).alias("accepted")).where("accepted").checkpoint()
        taken = pairs.join(owned, "batch_id", "left_semi").select("user_id")
        blocked = (pairs.join(taken, "user_id", "left_semi").join(owned, "batch_id", "left_anti")
                   .select("batch_id").distinct().withColumn("accepted", F.lit(False)))
        now = owned.unionByName(blocked).checkpoint()
        decided = now if decided is None else decided.unionByName(now)
        pairs = pairs.join(now, "batch_id", "left_anti").checkpoint()
        if pairs.isEmpty():
            return decided
        first = pairs.groupBy("user_id").agg(F.min("batch_id").alias("first"))
        groups = connected_components(pairs.join(first, "user_id").select("batch_id", "first"))
        grouped = pairs.join(groups.withColumnRenamed("id", "batch_id"), "batch_id", "left").withColumn(
            "component", F.coalesce("component", "batch_id"))
        small = grouped.groupBy("component").count().where(F.col("count") <= task_pairs)
        solved = (grouped.join(small, "component", "left_semi").groupBy("component")
                  .applyInPandas(in_order, "batch_id long, accepted boolean").checkpoint())
        decided = decided.unionByName(solved)
        pairs = pairs.join(solved, "batch_id", "left_anti").checkpoint()
        if pairs.isEmpty():
            return decided


def accepted_batches(requests: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide which request batches may be inserted as new customers.

    Batches are taken in ascending batch_id. A batch is accepted when all its
    rows are valid, no user_id repeats in it, none is stored, and none was
    inserted by an earlier accepted batch (:func:`decide_in_order`). Returns
    ``(accepted batch ids, rejected batches with reasons)``.
    """
    parsed = req.parse_requests(requests)
    stored = customers.select("user_id").distinct().withColumn("_stored", F.lit(True))
    keys = (parsed.groupBy("batch_id", "user_id")
            .agg(F.count(F.lit(1)).alias("_n")).join(stored, "user_id", "left"))
    static = keys.groupBy("batch_id").agg(
        F.count_if(F.col("user_id").isNull()).alias("_null_keys"),
        F.count_if(F.col("_n") > 1).alias("_repeated"),
        F.count_if(F.col("_stored").isNotNull()).alias("_stored_keys"))
    invalid = parsed.groupBy("batch_id").agg(
        F.count_if(F.col("reason").isNotNull()).alias("_bad_rows"))
    verdict = static.join(invalid, "batch_id")
    reasons = F.concat_ws(", ",
                          F.when(F.col("_bad_rows") > 0, F.lit("invalid rows")),
                          F.when(F.col("_repeated") > 0, F.lit("repeated user_id")),
                          F.when(F.col("_stored_keys") > 0, F.lit("user_id already stored")))
    verdict = verdict.withColumn("reason", F.when(reasons != "", reasons))
    verdict = verdict.checkpoint()
    candidates = verdict.where(F.col("reason").isNull()).select("batch_id")
    decided = decide_in_order(keys.join(candidates, "batch_id", "left_semi").select("batch_id", "user_id").checkpoint())
    rejected = verdict.where(F.col("reason").isNotNull()).select("batch_id", "reason").unionByName(
        decided.where("NOT accepted").select(
            "batch_id", F.lit("user_id inserted by an earlier batch").alias("reason")))
    return decided.where("accepted").select("batch_id"), rejected


def taken_keys(requests: DataFrame, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Keys of rejected batches that an earlier accepted batch inserts, in the columns of
    :func:`kilnworks.operators.requests.find_key_conflicts`. Accepted keys are unique, so
    the join adds no rows."""
    keys = requests.where(F.col("user_id").isNotNull())
    taken = keys.join(accepted, "batch_id", "left_semi").select(
        "user_id", F.col("batch_id").alias("_by"))
    return (keys.join(rejected.select("batch_id"), "batch_id", "left_semi")
            .groupBy("batch_id", "user_id").agg(F.count(F.lit(1)).alias("rows"))
            .join(taken, "user_id").where(F.col("_by") < F.col("batch_id"))
            .select("batch_id", "user_id", F.lit("inserted by an earlier batch").alias("reason"), "rows"))


def score_and_insert(spark: SparkSession, requests: DataFrame, target: str,
                     seed: int = DEFAULT_SEED, on_reject: str = "quarantine",
                     quarantine: str | None = None, now: _dt.datetime | None = None
                     ) -> DataFrame:
    """Score each request batch as one call and insert the scores as new customers.

    A batch with an invalid row, a repeated key or a key already stored (or
    inserted by an earlier batch) is rejected whole: written to
    ``quarantine`` with its reason and its conflicting keys, or, with
    ``on_reject='raise'``, the job fails before writing. Inserted rows carry
    user_id, credit_score, grade and the insert instant; income and loan_amt
    stay NULL. No accepted row fails the job. Returns the inserted rows with
    their batch_id.
    """
    if on_reject not in ("quarantine", "raise"):
        raise ValueError("on_reject must be 'quarantine' or 'raise'")
    create_customers_table(spark, target)
    customers = read_customers(spark, target)
    accepted, rejected = accepted_batches(requests, customers)
    if not rejected.isEmpty():
        if on_reject == "raise":
            sample = ", ".join(str(r["batch_id"]) for r in rejected.limit(5).collect())
            raise RejectedBatchError(f"request batches rejected: {sample}")
        if quarantine:
            rejected.write.mode("overwrite").parquet(f"{quarantine}/batches")
            (req.find_key_conflicts(requests, customers)
             .join(rejected.select("batch_id"), "batch_id", "left_semi")
             .unionByName(taken_keys(requests, accepted, rejected))
             .write.mode("overwrite").parquet(f"{quarantine}/key_conflicts"))
    rows = req.parse_requests(requests).join(accepted, "batch_id", "left_semi")
    scored = score_columns(rows.select("batch_id", "user_id", "income"), seed)
    staged, staging = wh.stage(scored.select("user_id", "batch_id", "credit_score", "grade"),
                               "inserted-scores")
    if staged.isEmpty():
        wh.remove_staging(spark, staging)
        raise NoScoresError("no accepted request batch: nothing to insert")
    now = now or now_utc()
    append_customers(spark, fill_defaults(staged.drop("batch_id"), CUSTOMERS, now), target)
    return staged
