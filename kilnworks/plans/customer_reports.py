"""Read-only customer, request and reply reports over a lake folder.

Each report is a function of ``(spark, lake)``; the ``*_SQL`` constants state
the same result in DuckDB SQL over the lake's tables for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnworks.functions.ids import is_customer_id, is_sensor_id
from kilnworks.functions.scoring import credit_grade
from kilnworks.operators import replies as rep
from kilnworks.operators import requests as req
from kilnworks.operators.scoring import score_columns
from kilnworks.operators.scoring import score_customers as _score_customers
from kilnworks.plans import sql_fragments as q
from kilnworks.sources.lake import read_table


def _customers(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "customers")


# -- customers -----------------------------------------------------------------

def grade_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Customers per stored grade (NULL is its own group) and how many are scored."""
    return _customers(spark, lake).groupBy("grade").agg(
        F.count(F.lit(1)).alias("customers"), F.count("credit_score").alias("scored"))


GRADE_COUNTS_SQL = """
SELECT grade, count(*) AS customers, count(credit_score) AS scored FROM customers GROUP BY grade
"""


def select_unscored(spark: SparkSession, lake: str) -> DataFrame:
    """Customers still waiting for a score, with the fields the scorer needs."""
    return (_customers(spark, lake).where(F.col("credit_score").isNull())
            .select("user_id", "income", "loan_amt"))


SELECT_UNSCORED_SQL = """
SELECT user_id, income, loan_amt FROM customers WHERE credit_score IS NULL
"""


def validate_customer_inputs(spark: SparkSession, lake: str) -> DataFrame:
    """Pending customers the scorer would reject for a missing field, with reason."""
    c = _customers(spark, lake)
    reason = F.concat_ws(", ", F.when(F.col("income").isNull(), F.lit("income missing")),
                         F.when(F.col("loan_amt").isNull(), F.lit("loan_amt missing")))
    return (c.where(F.col("credit_score").isNull()
                    & (F.col("income").isNull() | F.col("loan_amt").isNull()))
            .select("user_id", reason.alias("reason")))


VALIDATE_CUSTOMER_INPUTS_SQL = """
SELECT user_id,
       concat_ws(', ', CASE WHEN income IS NULL THEN 'income missing' END,
                       CASE WHEN loan_amt IS NULL THEN 'loan_amt missing' END) AS reason
FROM customers WHERE credit_score IS NULL AND (income IS NULL OR loan_amt IS NULL)
"""


def check_customer_grades(spark: SparkSession, lake: str) -> DataFrame:
    """Customers whose stored grade does not follow their stored score."""
    c = _customers(spark, lake).withColumn("expected_grade", credit_grade("credit_score"))
    return (c.where(~F.col("grade").eqNullSafe(F.col("expected_grade")))
            .select("user_id", "credit_score", "grade", "expected_grade"))


CHECK_CUSTOMER_GRADES_SQL = f"""
WITH e AS (SELECT user_id, credit_score, grade, {q.grade('credit_score')} AS expected_grade
           FROM customers)
SELECT * FROM e WHERE grade IS DISTINCT FROM expected_grade
"""


def score_customers(spark: SparkSession, lake: str) -> DataFrame:
    """The default formula for every customer with income and loan amount."""
    return _score_customers(_customers(spark, lake))


SCORE_CUSTOMERS_SQL = f"""
SELECT user_id, {q.income_bonus('income')} AS income_bonus, {q.base_score('user_id')} AS base_score,
       {q.credit_score('income', 'user_id')} AS credit_score,
       {q.grade(q.credit_score('income', 'user_id'))} AS grade
FROM customers WHERE income IS NOT NULL AND loan_amt IS NOT NULL
"""


def entity_id_format_check(spark: SparkSession, lake: str) -> DataFrame:
    """Sensor and customer keys, in every table that holds them, that break
    the formats SENSOR_<n> and C<at least three digits>, with row counts."""
    sources = [
        ("raw_readings", "sensor_id", is_sensor_id),
        ("sensor_readings", "sensor_id", is_sensor_id),
        ("customers", "user_id", is_customer_id),
        ("score_requests", "user_id", is_customer_id),
    ]
    parts = []
    for table, column, check in sources:
        df = read_table(spark, lake, table).select(F.col(column).alias("id_value"))
        parts.append(df.where(~check("id_value"))
                     .groupBy("id_value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(f"{table}.{column}").alias("source"), "id_value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ENTITY_ID_FORMAT_CHECK_SQL = """
WITH s AS (
  SELECT 'raw_readings.sensor_id' AS source, sensor_id AS id_value, 'S' AS kind FROM raw_readings
  UNION ALL SELECT 'sensor_readings.sensor_id', sensor_id, 'S' FROM sensor_readings
  UNION ALL SELECT 'customers.user_id', user_id, 'C' FROM customers
  UNION ALL SELECT 'score_requests.user_id', user_id, 'C' FROM score_requests
)
SELECT source, id_value, count(*) AS rows FROM s
WHERE NOT coalesce(CASE WHEN kind = 'S' THEN regexp_full_match(id_value, 'SENSOR_(0|[1-9][0-9]*)')
                        ELSE regexp_full_match(id_value, 'C([0-9]{3}|[1-9][0-9]{3,})') END, false)
GROUP BY source, id_value
"""


# -- scoring requests ------------------------------------------------------------

def _requests(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "score_requests")


def validate_score_requests(spark: SparkSession, lake: str) -> DataFrame:
    """Every request row with typed fields, reject reasons and the batch verdict."""
    return req.validate_score_requests(_requests(spark, lake))


_PARSED_REQUESTS_SQL = f"""
p AS (SELECT batch_id, user_id, income AS income_text, loan_amt AS loan_text,
             {q.strict_long('income')} AS income, {q.strict_long('loan_amt')} AS loan_amt
      FROM score_requests),
r AS (SELECT *, nullif(concat_ws(', ',
        CASE WHEN user_id IS NULL THEN 'user_id missing' END,
        CASE WHEN income_text IS NULL THEN 'income missing' END,
        CASE WHEN income_text IS NOT NULL AND income IS NULL THEN 'income not an integer' END,
        CASE WHEN loan_text IS NULL THEN 'loan_amt missing' END,
        CASE WHEN loan_text IS NOT NULL AND loan_amt IS NULL THEN 'loan_amt not an integer' END),
        '') AS reason FROM p)
"""

VALIDATE_SCORE_REQUESTS_SQL = f"""
WITH {_PARSED_REQUESTS_SQL}
SELECT batch_id, user_id, income, loan_amt, reason,
       bool_and(reason IS NULL) OVER (PARTITION BY batch_id) AS batch_ok
FROM r
"""


def encode_request_batches(spark: SparkSession, lake: str) -> DataFrame:
    """Each batch's valid requests as the JSON payload sent to the scoring service."""
    return req.encode_request_batches(_requests(spark, lake))


ENCODE_REQUEST_BATCHES_SQL = f"""
WITH {_PARSED_REQUESTS_SQL}
SELECT batch_id, count(*) AS n_requests,
       CAST(to_json(list(struct_pack(user_id := user_id, income := income, loan_amt := loan_amt)
                         ORDER BY user_id, income, loan_amt)) AS VARCHAR) AS payload
FROM r WHERE reason IS NULL GROUP BY batch_id
"""


def predict_batches(spark: SparkSession, lake: str) -> DataFrame:
    """The scoring service's answer to each request batch (200 or 422)."""
    return req.predict_batches(_requests(spark, lake))


PREDICT_BATCHES_SQL = f"""
WITH {_PARSED_REQUESTS_SQL},
s AS (SELECT *, {q.credit_score('income', 'user_id')} AS credit_score FROM r)
SELECT batch_id,
       CASE WHEN count(reason) = 0 THEN 200 ELSE 422 END AS status_code,
       CAST(CASE WHEN count(reason) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS n_scored,
       CASE WHEN count(reason) = 0 THEN CAST(to_json(list(struct_pack(
           user_id := user_id, credit_score := credit_score,
           grade := {q.grade('credit_score')})
           ORDER BY user_id, credit_score)) AS VARCHAR) END AS body
FROM s GROUP BY batch_id
"""


def find_key_conflicts(spark: SparkSession, lake: str) -> DataFrame:
    """Request keys a primary key would refuse: NULL, repeated in a batch, stored."""
    return req.find_key_conflicts(_requests(spark, lake), _customers(spark, lake))


FIND_KEY_CONFLICTS_SQL = """
WITH k AS (SELECT batch_id, user_id, count(*) AS rows FROM score_requests GROUP BY ALL)
SELECT batch_id, user_id, 'null' AS reason, rows FROM k WHERE user_id IS NULL
UNION ALL
SELECT batch_id, user_id, 'repeated' AS reason, rows FROM k WHERE user_id IS NOT NULL AND rows > 1
UNION ALL
SELECT batch_id, user_id, 'stored' AS reason, rows FROM k
WHERE user_id IN (SELECT user_id FROM customers)
"""


# -- scoring replies -------------------------------------------------------------------

def validate_score_replies(spark: SparkSession, lake: str) -> DataFrame:
    """Reply bodies decoded into typed score rows, failures flagged with reasons."""
    return rep.decode_replies(read_table(spark, lake, "score_replies"))


DECODED_REPLIES_SQL = """
ok AS (SELECT batch_id, received_at, CAST(body AS JSON) AS j FROM score_replies
       WHERE status_code = 200
         AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)),
el AS (SELECT batch_id, received_at, unnest(CAST(j AS JSON[])) AS e,
              unnest(generate_series(1, CAST(json_array_length(j) AS BIGINT))) AS position FROM ok),
typed AS (
  SELECT batch_id, received_at, CAST(position AS INTEGER) AS position,
         CASE WHEN json_type(e -> 'user_id') = 'VARCHAR' THEN e ->> 'user_id' END AS user_id,
         CASE WHEN json_type(e -> 'credit_score') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                   AND regexp_full_match(e ->> 'credit_score', '-?[0-9]+')
              THEN try_cast(e ->> 'credit_score' AS INTEGER) END AS credit_score,
         CASE WHEN json_type(e -> 'grade') = 'VARCHAR' THEN e ->> 'grade' END AS grade
  FROM el),
decoded AS (
  SELECT *, nullif(concat_ws(', ', CASE WHEN user_id IS NULL THEN 'user_id missing' END,
                                   CASE WHEN credit_score IS NULL THEN 'credit_score invalid' END,
                                   CASE WHEN grade IS NULL THEN 'grade missing' END), '') AS reason
  FROM typed
  UNION ALL
  SELECT batch_id, received_at, NULL, NULL, NULL, NULL, 'reply failed' FROM score_replies
  WHERE NOT (status_code = 200
             AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false))
)
"""

VALIDATE_SCORE_REPLIES_SQL = f"""
WITH {DECODED_REPLIES_SQL}
SELECT batch_id, received_at, position, user_id, credit_score, grade, reason FROM decoded
"""


def orphan_score_replies(spark: SparkSession, lake: str) -> DataFrame:
    """Valid reply elements whose user_id matches no customer."""
    valid = rep.valid_scores(read_table(spark, lake, "score_replies"))
    keys = _customers(spark, lake).select("user_id")
    return valid.join(keys, "user_id", "left_anti").select(
        "batch_id", "received_at", "position", "user_id", "credit_score", "grade")


ORPHAN_SCORE_REPLIES_SQL = f"""
WITH {DECODED_REPLIES_SQL}
SELECT batch_id, received_at, position, user_id, credit_score, grade FROM decoded
WHERE reason IS NULL AND user_id NOT IN (SELECT user_id FROM customers)
"""


def grade_migration(spark: SparkSession, lake: str) -> DataFrame:
    """How a full rescore would move customers between grades: one row per
    (stored grade, rescored grade) with the number of customers. Customers
    without income or loan amount keep their stored grade."""
    customers = _customers(spark, lake).withColumnRenamed("grade", "stored_grade")
    ready = F.col("income").isNotNull() & F.col("loan_amt").isNotNull()
    return (score_columns(customers)
            .withColumn("new_grade", F.when(ready, F.col("grade")).otherwise(F.col("stored_grade")))
            .groupBy("stored_grade", "new_grade")
            .agg(F.count(F.lit(1)).alias("customers")))


GRADE_MIGRATION_SQL = f"""
WITH r AS (
  SELECT user_id, grade,
         CASE WHEN income IS NOT NULL AND loan_amt IS NOT NULL
              THEN {q.grade(q.credit_score('income', 'user_id'))} ELSE grade END AS new_grade
  FROM customers)
SELECT grade AS stored_grade, new_grade, count(*) AS customers FROM r GROUP BY ALL
"""


def scoring_backlog(spark: SparkSession, lake: str) -> DataFrame:
    """Per day customers were created (UTC): customers, scored, pending, and
    pending that cannot be scored because income or loan amount is missing."""
    c = _customers(spark, lake)
    pending = F.col("credit_score").isNull()
    blocked = pending & (F.col("income").isNull() | F.col("loan_amt").isNull())
    # The UTC calendar day of the instant, whatever the session time zone.
    created = F.date_from_unix_date(
        F.floor(F.unix_seconds("created_at") / F.lit(86400)).cast("int"))
    return c.groupBy(created.alias("created_on")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(~pending).alias("scored"),
        F.count_if(pending).alias("pending"),
        F.count_if(blocked).alias("blocked"))


SCORING_BACKLOG_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS created_on, count(*) AS customers,
       count(*) FILTER (WHERE credit_score IS NOT NULL) AS scored,
       count(*) FILTER (WHERE credit_score IS NULL) AS pending,
       count(*) FILTER (WHERE credit_score IS NULL AND (income IS NULL OR loan_amt IS NULL))
         AS blocked
FROM customers GROUP BY 1
"""
