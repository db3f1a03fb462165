"""Batch credit scoring.

The default scorer is one projection of built-in expressions (no Python), so
it runs inside whole-stage code generation and gives the same result for a
key however the data is partitioned or retried. A user's model or a remote
scoring client plugs in through :func:`score_with_model`, which feeds it
Arrow batches of bounded size with ``mapInPandas``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs as pa_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnworks.functions.scoring import (
    DEFAULT_SEED, base_score, credit_grade, credit_score, income_bonus,
    stored_score,
)
from kilnworks.schemas import SCORE_RESPONSE


def score_columns(df: DataFrame, seed: int = DEFAULT_SEED, keep_parts: bool = False,
                  exact: bool = False) -> DataFrame:
    """Add ``credit_score`` and ``grade`` (and optionally the formula's parts)
    from ``user_id`` and ``income``. ``loan_amt`` does not affect the score.

    Scores are INT, as tables store them, or BIGINT when ``exact``."""
    out = df.withColumn("base_score", base_score("user_id", seed)).withColumn(
        "income_bonus", income_bonus("income"))
    score = credit_score("income", F.col("base_score"))
    out = out.withColumn("credit_score", score if exact else stored_score(score))
    out = out.withColumn("grade", credit_grade("credit_score"))
    return out if keep_parts else out.drop("base_score", "income_bonus")


def score_customers(customers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score every customer with income and loan amount, whatever its stored score."""
    ready = customers.where(F.col("income").isNotNull() & F.col("loan_amt").isNotNull())
    return score_columns(ready.select("user_id", "income"), seed, keep_parts=True).select(
        "user_id", "income_bonus", "base_score", "credit_score", "grade")


def score_with_model(requests: DataFrame,
                     model: Callable[[pd.DataFrame], pd.DataFrame],
                     batch_rows: int = 500, answers: str | None = None) -> DataFrame:
    """Score requests with a user-supplied model, ``batch_rows`` rows per call.

    ``requests`` must hold validated ``user_id, income, loan_amt`` rows.
    ``model`` receives a pandas frame of those three columns and returns one
    row per input row with ``user_id, credit_score, grade``. Calls never see
    more than ``batch_rows`` rows, so a remote service gets bounded requests.
    The answer is checked like a service reply (row count, order of user_ids,
    integer scores, grades present); a bad answer fails the task.

    Spark may run a task again after a failure. With ``answers``, a folder that all
    machines reach, each checked answer is kept there under a digest of its call, and
    a call that was answered before isn't made again. Without it, write the result
    before using it more than once.
    """
    if batch_rows <= 0:
        raise ValueError("batch_rows must be positive")
    cols = ["user_id", "income", "loan_amt"]

    # Everything below runs on the executors; it is a closure so that it is
    # shipped by value and needs only pandas and PyArrow there.
    def checked(chunk: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        # Validated like a scoring-service response: one row per request, in
        # request order, same user_id, an integer score within INT range and a grade.
        if len(answer) != len(chunk):
            raise ValueError(f"model answered {len(answer)} rows for {len(chunk)} requests")
        missing = {"user_id", "credit_score", "grade"} - set(answer.columns)
        if missing:
            raise ValueError(f"model answer lacks {sorted(missing)}")
        answer = answer.reset_index(drop=True)
        if not answer["user_id"].astype("string").equals(chunk["user_id"].astype("string")):
            raise ValueError("model answer does not follow the requested user_ids")
        scores = pd.to_numeric(answer["credit_score"], errors="coerce")
        bad = scores.isna() | (scores % 1 != 0) | (scores < -(2 ** 31)) | (scores > 2 ** 31 - 1)
        if bad.any() or answer["grade"].isna().any():
            raise ValueError("model answer has a missing or non-integer score or grade")
        return pd.DataFrame({
            "user_id": answer["user_id"].astype("string"),
            "credit_score": scores.astype("Int32"),
            "grade": answer["grade"].astype("string"),
        })

    def answered(chunk: pd.DataFrame) -> pd.DataFrame:
        if answers is None:
            return checked(chunk, model(chunk))
        digest = hashlib.sha256(chunk.to_json(orient="values").encode()).hexdigest()
        store, folder = pa_fs.FileSystem.from_uri(answers)
        name = f"{folder}/{digest}.arrow"
        if store.get_file_info(name).type == pa_fs.FileType.NotFound:
            table = pa.Table.from_pandas(checked(chunk, model(chunk)), preserve_index=False)
            store.create_dir(folder)
            # An answer appears under its name when it is whole.
            draft = f"{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as out, pa.ipc.new_stream(out, table.schema) as writer:
                writer.write_table(table)
            store.move(draft, name)
        with store.open_input_stream(name) as stored:
            return pa.ipc.open_stream(stored).read_all().to_pandas()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for start in range(0, len(frame), batch_rows):
                yield answered(frame.iloc[start:start + batch_rows][cols].reset_index(drop=True))

    requests = requests.select(*cols)
    # In one order, a task that runs again makes the same calls.
    return (requests.sortWithinPartitions(*cols) if answers else requests).mapInPandas(run, SCORE_RESPONSE)


def score_batches(requests: DataFrame, scorer: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                  seed: int = DEFAULT_SEED, batch_rows: int = 500, answers: str | None = None) -> DataFrame:
    """``(user_id, credit_score, grade)`` for validated requests: the built-in
    formula by default (pure JVM expressions), or ``scorer`` called on bounded
    Arrow batches (see :func:`score_with_model`)."""
    if scorer is None:
        return score_columns(requests.select("user_id", "income"), seed).select(
            "user_id", "credit_score", "grade")
    return score_with_model(requests, scorer, batch_rows, answers)


def formula_model(seed: int = DEFAULT_SEED) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The default formula as a pandas model, for checking custom-model plumbing."""
    def model(frame: pd.DataFrame) -> pd.DataFrame:
        def base(uid: str) -> int:
            digest = hashlib.md5(f"{seed}:score:{uid}".encode("utf-8")).hexdigest()
            return 300 + int(digest[:8], 16) % 301

        bases = frame["user_id"].map(base)
        scores = (bases + (frame["income"] // 1000) * 10).clip(upper=990)
        grades = scores.map(lambda s: "A" if s >= 800 else ("B" if s >= 600 else "C"))
        return pd.DataFrame({"user_id": frame["user_id"], "credit_score": scores,
                             "grade": grades})

    return model
