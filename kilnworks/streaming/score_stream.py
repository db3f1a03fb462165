"""Streaming scoring of requests and streaming application of replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilnworks.functions.scoring import DEFAULT_SEED
from kilnworks.operators import replies as rep
from kilnworks.operators.requests import parse_requests
from kilnworks.operators.scoring import score_columns
from kilnworks.plans.customer_jobs import apply_updates
from kilnworks.schemas import SCORE_REPLIES, SCORE_REQUESTS


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def scored_requests_stream(requests: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid request rows scored (stateless, so each row is scored once per
    micro-batch and the file sink's log keeps it exactly once)."""
    parsed = parse_requests(requests).where(F.col("reason").isNull())
    return score_columns(parsed, seed).select(
        "batch_id", "user_id", "income", "loan_amt", "credit_score", "grade")


def rejected_requests_stream(requests: DataFrame) -> DataFrame:
    """Invalid request rows with the reason, as received."""
    return (parse_requests(requests).where(F.col("reason").isNotNull())
            .select("batch_id", "user_id", "reason", "sent_at"))


def start_request_scoring(spark: SparkSession, inbox: str, scores_sink: str,
                          rejects_sink: str, checkpoint: str, seed: int = DEFAULT_SEED,
                          available_now: bool = True) -> list[StreamingQuery]:
    """Score every arriving request row once; invalid rows go to ``rejects_sink``."""
    requests = spark.readStream.schema(SCORE_REQUESTS).parquet(inbox)
    return [
        _start(scored_requests_stream(requests, seed), scores_sink, f"{checkpoint}/scores",
               available_now),
        _start(rejected_requests_stream(requests), rejects_sink, f"{checkpoint}/rejects",
               available_now),
    ]


def apply_replies_batch(spark: SparkSession, replies: DataFrame, customers_path: str,
                        quarantine: str | None = None, batch_id: int | None = None) -> None:
    """Merge one micro-batch of replies into customers by key.

    Setting a key to the batch's latest valid score is idempotent, so a
    micro-batch replayed after a failure leaves the same table. Rejects of
    micro-batch N go to ``quarantine/stream_batch=N``, replaced on a replay.
    """
    decoded = rep.decode_replies(replies)
    if quarantine:
        target = quarantine if batch_id is None else f"{quarantine}/stream_batch={batch_id}"
        decoded.where(F.col("reason").isNotNull()).write.mode(
            "append" if batch_id is None else "overwrite").parquet(target)
    winners = rep.latest_scores(decoded.where(F.col("reason").isNull()))
    if winners.isEmpty():
        return
    apply_updates(spark, customers_path, winners, check_unique=False)


def start_reply_merge(spark: SparkSession, inbox: str, customers_path: str, checkpoint: str,
                      quarantine: str | None = None, available_now: bool = True
                      ) -> StreamingQuery:
    """Apply every arriving scoring reply once to customers, in arrival order."""
    replies = spark.readStream.schema(SCORE_REPLIES).parquet(inbox)

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_replies_batch(spark, batch, customers_path, quarantine, batch_id)

    writer = replies.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
