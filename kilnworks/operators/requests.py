"""Scoring requests: validation, batch payloads and the scoring service's answer.

A request row needs a user_id and integer income and loan_amt fields; an
integer field is an optional minus and ASCII digits within 64 bits. One bad
row makes the scoring service refuse the whole call (batch).

Per-batch verdicts are computed with an aggregation (combined map-side) and
joined back on batch_id, so adaptive execution can split a very large batch
across tasks; a window over batch_id could not be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnworks.functions.scoring import DEFAULT_SEED, strict_long
from kilnworks.operators.scoring import score_columns


def _reason(user_id, income_text, loan_text, income, loan) -> F.Column:
    parts = [
        F.when(user_id.isNull(), F.lit("user_id missing")),
        F.when(income_text.isNull(), F.lit("income missing")),
        F.when(income_text.isNotNull() & income.isNull(), F.lit("income not an integer")),
        F.when(loan_text.isNull(), F.lit("loan_amt missing")),
        F.when(loan_text.isNotNull() & loan.isNull(), F.lit("loan_amt not an integer")),
    ]
    joined = F.concat_ws(", ", *parts)
    return F.when(joined != "", joined)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Typed request rows: income and loan_amt as BIGINT (NULL when invalid),
    and ``reason`` listing the failed checks (NULL for a valid row)."""
    income = strict_long("income")
    loan = strict_long("loan_amt")
    return requests.select(
        "batch_id", "user_id",
        income.alias("income"), loan.alias("loan_amt"),
        _reason(F.col("user_id"), F.col("income"), F.col("loan_amt"), income, loan)
        .alias("reason"),
        *[c for c in requests.columns if c not in ("batch_id", "user_id", "income", "loan_amt")])


def batch_verdicts(parsed: DataFrame) -> DataFrame:
    """One row per batch: rows, rejected rows and ``batch_ok``."""
    return parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows")).withColumn(
        "batch_ok", F.col("rejected_rows") == 0)


def validate_score_requests(requests: DataFrame) -> DataFrame:
    """Every request row with its typed fields, reason and the batch verdict."""
    parsed = parse_requests(requests)
    verdicts = batch_verdicts(parsed).select("batch_id", "batch_ok")
    return parsed.join(verdicts, "batch_id").select(
        "batch_id", "user_id", "income", "loan_amt", "reason", "batch_ok")


class RejectedRequestsError(ValueError):
    """Raised when request rows fail validation and rejects are not quarantined."""


def check_score_requests(requests: DataFrame, on_reject: str = "raise",
                         quarantine: str | None = None) -> DataFrame:
    """Valid, typed request rows (user_id, income, loan_amt, batch_id).

    By default any rejected row fails the call, as the scoring service
    refuses a whole request on one bad row; with ``on_reject='quarantine'``
    rejected rows are written to ``quarantine`` with their reasons and the
    valid rows go on.
    """
    if on_reject not in ("raise", "quarantine"):
        raise ValueError("on_reject must be 'raise' or 'quarantine'")
    parsed = parse_requests(requests)
    rejected = parsed.where(F.col("reason").isNotNull())
    if on_reject == "raise":
        sample = rejected.select("batch_id", "user_id", "reason").limit(5).collect()
        if sample:
            raise RejectedRequestsError(
                "invalid scoring requests: " + "; ".join(
                    f"batch {r.batch_id} user {r.user_id!r}: {r.reason}" for r in sample))
    elif quarantine:
        rejected.write.mode("overwrite").parquet(quarantine)
    return parsed.where(F.col("reason").isNull()).select(
        "batch_id", "user_id", "income", "loan_amt")


def encode_request_batches(requests: DataFrame) -> DataFrame:
    """Each batch's valid requests as one JSON array payload, as sent to the
    scoring service. A batch of any size gives one payload."""
    valid = parse_requests(requests).where(F.col("reason").isNull())
    return valid.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.to_json(F.array_sort(F.collect_list(F.struct("user_id", "income", "loan_amt"))))
        .alias("payload"))


def predict_batches(requests: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Answer each batch as the scoring service does: 422 and no body when any
    row is invalid, else 200 with every row scored (repeats allowed, scores of
    any size exact). Refused batches are known before any row is gathered, so
    their rows never are."""
    parsed = parse_requests(requests)
    judged = score_columns(parsed, seed, exact=True).join(batch_verdicts(parsed), "batch_id")
    answer = judged.groupBy("batch_id", "batch_ok", "batch_rows").agg(
        F.collect_list(F.when(F.col("batch_ok"), F.struct("user_id", "credit_score", "grade")))
        .alias("_scores"))
    ok = F.col("batch_ok")
    return answer.select(
        "batch_id",
        F.when(ok, F.lit(200)).otherwise(F.lit(422)).cast("int").alias("status_code"),
        F.when(ok, F.col("batch_rows")).otherwise(F.lit(0)).cast("long").alias("n_scored"),
        F.when(ok, F.to_json(F.array_sort("_scores"))).alias("body"))


def find_key_conflicts(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Keys a primary key would refuse: NULL, repeated within a batch, or
    already stored. Keys compare exactly (case and spaces included)."""
    per_key = requests.groupBy("batch_id", "user_id").agg(F.count(F.lit(1)).alias("rows"))
    stored = customers.select("user_id").distinct().withColumn("_stored", F.lit(True))
    is_null, rows = F.col("user_id").isNull(), F.col("rows")
    reasons = F.array_compact(F.array(
        F.when(is_null, F.lit("null")), F.when(~is_null & (rows > 1), F.lit("repeated")),
        F.when(F.col("_stored"), F.lit("stored"))))
    return per_key.join(stored, "user_id", "left").select(
        "batch_id", "user_id", F.explode(reasons).alias("reason"), "rows")
