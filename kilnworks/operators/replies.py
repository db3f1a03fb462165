"""Replies of the external scoring service: decoding, validation, latest score.

A reply counts when its status is 200 and its body is one JSON array (in double
quotes; of a name that an object repeats, the last value counts). Each element should carry a string ``user_id``, an integer ``credit_score`` (a
JSON number or quoted digits within INT range) and a string ``grade``;
ranges and grade letters are not checked here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnworks.functions.scoring import strict_int_text


_FIELDS = ("user_id", "credit_score", "grade")


def _reply_elements(body: F.Column) -> F.Column:
    """The fields of each element, in their JSON types."""
    def array_of(element: T.DataType) -> F.Column:
        # Inside brackets of its own, text after the array breaks the JSON or adds to it.
        parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(T.ArrayType(element)),
                             {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
        return F.when(F.size(parsed) == 1, parsed[0])

    objects = array_of(T.StructType([T.StructField(name, T.VariantType()) for name in _FIELDS]))
    # An array with other values than objects has to be read value by value.
    values = F.transform(array_of(T.VariantType()), lambda value: F.struct(*(
        F.try_variant_get(value, f"$.{name}", "variant").alias(name) for name in _FIELDS)))
    return F.coalesce(objects, values)


def _field(name: str) -> tuple[F.Column, F.Column]:
    """A field's text and its JSON type; NULL where the element isn't an object or lacks it."""
    value = F.col("_e")[name]
    return F.try_variant_get(value, "$", "string"), F.schema_of_variant(value)


def _string(name: str) -> F.Column:
    text, kind = _field(name)
    return F.when(kind == "STRING", text)


def _integer(name: str) -> F.Column:
    text, kind = _field(name)
    return F.when(kind.isin("BIGINT", "STRING") & strict_int_text(text), text.try_cast("int"))


def decode_replies(replies: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per reply element, or one 'reply failed' row per failed reply.

    Columns: batch_id, received_at, position (from 1), user_id, credit_score,
    grade, reason (NULL when the element is valid), then the replies' ``keep`` columns.
    """
    elements = F.when(F.col("status_code") == 200, _reply_elements(F.col("body")))
    exploded = (replies.select("batch_id", "received_at", *keep, elements.alias("_elements"))
                .select("batch_id", "received_at", *keep, F.col("_elements").isNull().alias("_failed"),
                        F.posexplode_outer("_elements").alias("_pos", "_e"))
                .where(F.col("_failed") | F.col("_pos").isNotNull()))
    fields = exploded.select(
        "batch_id", "received_at", (F.col("_pos") + 1).cast("int").alias("position"),
        _string("user_id").alias("user_id"), _integer("credit_score").alias("credit_score"),
        _string("grade").alias("grade"), "_failed", *keep)
    faults = F.concat_ws(", ",
                         F.when(F.col("user_id").isNull(), F.lit("user_id missing")),
                         F.when(F.col("credit_score").isNull(), F.lit("credit_score invalid")),
                         F.when(F.col("grade").isNull(), F.lit("grade missing")))
    reason = F.when(F.col("_failed"), F.lit("reply failed")).when(faults != "", faults)
    return fields.select("batch_id", "received_at", "position", "user_id", "credit_score", "grade",
                         reason.alias("reason"), *keep)


def valid_scores(replies: DataFrame) -> DataFrame:
    """Valid reply elements only (no reason)."""
    return decode_replies(replies).where(F.col("reason").isNull()).drop("reason")


def latest_scores(elements: DataFrame) -> DataFrame:
    """The winning score per user_id: latest received_at, then larger batch_id,
    then the later element of the body. A single aggregation whose partial
    step runs map-side, so a user scored very often stays cheap."""
    order = F.struct("received_at", "batch_id", "position")
    return (elements.groupBy("user_id")
            .agg(F.max_by(F.struct("credit_score", "grade"), order).alias("_w"))
            .select("user_id", F.col("_w.credit_score").alias("credit_score"),
                    F.col("_w.grade").alias("grade")))
