"""Scoring jobs that remember: a log of applied scores, and renewal of old ones."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilnworks.functions.scoring import DEFAULT_SEED
from kilnworks.operators import replies as rep
from kilnworks.operators.scoring import score_columns
from kilnworks.plans.customer_jobs import apply_updates, now_utc, pending_inputs, read_customers
from kilnworks.schemas import SCORE_HISTORY, SCORE_HISTORY_TABLE, SCORING_TIMES
from kilnworks.sources import warehouse as wh

WRITE = "write_id"
# Name of the last logged write that has reached the customers table.
APPLIED_MARK = "applied_write"


def _distinct_replies(replies: DataFrame) -> DataFrame:
    """Identical replies once, those of one call and instant numbered by their body."""
    same = Window.partitionBy("received_at", "batch_id").orderBy("body", "status_code")
    return (replies.select("batch_id", "received_at", "status_code", "body").distinct()
            .withColumn("body_no", F.row_number().over(same))
            .withColumn("body_hash", F.sha2("body", 256)))


def _with_previous(scores: DataFrame) -> DataFrame:
    """Add what each customer held before each score, from its stored and its earlier ones.

    Scores are ordered within a customer's day; the first of a day takes the last one
    of the days before. So a customer scored very often is spread over many tasks."""
    order = ["received_at", "batch_id", "body_no", "position"]
    held = F.struct("credit_score", "grade")
    scores = scores.withColumn("_day", F.to_date("received_at"))
    last = scores.groupBy("user_id", "_day").agg(F.max_by(held, F.struct(*order)).alias("_last"))
    days = last.select("user_id", "_day", F.lag("_last").over(
        Window.partitionBy("user_id").orderBy("_day")).alias("_carried"))
    before = F.lag(held).over(Window.partitionBy("user_id", "_day").orderBy(*order))
    return (scores.withColumn("_before", before).join(days, ["user_id", "_day"])
            .withColumn("_previous", F.coalesce("_before", "_carried", "_stored"))
            .withColumn("previous_score", F.col("_previous.credit_score"))
            .withColumn("previous_grade", F.col("_previous.grade")))


def _apply_write(spark: SparkSession, target: str, history: str, write_id: str) -> None:
    """Set customers to the last score that a logged write holds for each of them."""
    logged = wh.read(spark, history, SCORE_HISTORY_TABLE).where(F.col(WRITE) == write_id)
    # 'run' sorts after 'reply', as runs follow the replies.
    order = F.struct("source", "received_at", "batch_id", "body_no", "position")
    last = (logged.groupBy("user_id")
            .agg(F.max_by(F.struct("credit_score", "grade"), order).alias("_last"))
            .select("user_id", "_last.*"))
    apply_updates(spark, target, last, check_unique=False)
    wh.write_marker(spark, history, APPLIED_MARK, write_id)


def apply_and_log_scores(spark: SparkSession, replies: DataFrame, target: str, history: str,
                         seed: int = DEFAULT_SEED, now: _dt.datetime | None = None) -> DataFrame:
    """Apply scoring replies, then score customers still without a score, and log every
    applied score with its source, its time and what the customer held before.

    New entries are logged first, as one partition of ``history``, and then applied from
    there. A run that follows a stopped one finishes its write, and leaves out replies
    that are logged already, so no score is logged twice. Returns the whole log.
    """
    now = now or now_utc()
    wh.ensure_table(spark, history, SCORE_HISTORY_TABLE, [WRITE])
    log = wh.read(spark, history, SCORE_HISTORY_TABLE)
    newest = log.agg(F.max(WRITE)).first()[0]
    if newest and newest != wh.read_marker(spark, history, APPLIED_MARK):
        _apply_write(spark, target, history, newest)

    customers = read_customers(spark, target)
    stored = customers.select("user_id", F.struct("credit_score", "grade").alias("_stored"))
    decoded = rep.decode_replies(_distinct_replies(replies), keep=["body_hash", "body_no"])
    reply = ["batch_id", "received_at", "body_hash", "position"]
    fresh = (decoded.where(F.col("reason").isNull())
             .join(log.where(F.col("source") == "reply").select(*reply), reply, "left_anti")
             .join(stored, "user_id"))
    replied = _with_previous(fresh).withColumn("source", F.lit("reply"))
    pending, _ = pending_inputs(customers)
    scored = (score_columns(pending.select("user_id", "income", F.col("grade").alias("previous_grade")), seed)
              .join(fresh.select("user_id").distinct(), "user_id", "left_anti")
              .withColumn("source", F.lit("run")))
    write_id = f"{now:%Y%m%dT%H%M%S%f}"
    entries = replied.unionByName(scored, allowMissingColumns=True).withColumns(
        {"applied_at": F.lit(now), WRITE: F.lit(write_id)})
    staged, staging = wh.stage(entries.select(*[
        F.col(f.name).cast(f.dataType) for f in SCORE_HISTORY_TABLE.fields]), "score-history")
    if not staged.isEmpty():
        wh.replace_partitions(staged, history, WRITE, [write_id])
        _apply_write(spark, target, history, write_id)
    wh.remove_staging(spark, staging)
    return wh.read(spark, history, SCORE_HISTORY_TABLE).select(*SCORE_HISTORY.names)


def renew_due_scores(spark: SparkSession, replies: DataFrame, target: str, scoring_times: str,
                     as_of: _dt.datetime | None = None, period_days: int = 30,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Score customers without a score and those last scored ``period_days`` or more
    before ``as_of`` (default: the latest reply), and update them by key.

    A customer was last scored by its latest valid reply up to ``as_of`` or by an earlier
    run of this job, which notes its customers in ``scoring_times``; else when it was
    created. Returns the scored customers with the reason. A run stopped before its note
    is written scores the same customers again, with the same result.
    """
    as_of = as_of or replies.agg(F.max("received_at")).first()[0]
    instant = F.lit(as_of).cast("timestamp")
    wh.ensure_table(spark, scoring_times, SCORING_TIMES)
    answered = rep.valid_scores(replies.where(F.col("received_at") <= instant)).select(
        "user_id", F.col("received_at").alias("scored_at"))
    times = (answered.unionByName(wh.read(spark, scoring_times, SCORING_TIMES)
                                  .where(F.col("scored_at") <= instant))
             .groupBy("user_id").agg(F.max("scored_at").alias("scored_at")))
    unscored = F.col("previous_score").isNull()
    last = F.when(~unscored, F.coalesce("scored_at", "created_at"))
    overdue = F.col("last_scored_at").isNull() | (
        F.col("last_scored_at") <= instant - F.make_dt_interval(F.lit(period_days)))
    due = (read_customers(spark, target)
           .where(F.col("income").isNotNull() & F.col("loan_amt").isNotNull())
           .select("user_id", "income", "created_at", F.col("credit_score").alias("previous_score"))
           .join(times, "user_id", "left").withColumn("last_scored_at", last)
           .withColumn("reason", F.when(unscored, "unscored").when(overdue, "due"))
           .where(F.col("reason").isNotNull()))
    staged, _ = wh.stage(score_columns(due, seed).select(
        "user_id", "reason", "last_scored_at", "previous_score", "credit_score", "grade"), "renewed-scores")
    apply_updates(spark, target, staged, check_unique=False)
    wh.append(staged.select("user_id", instant.alias("scored_at")), scoring_times)
    return staged
