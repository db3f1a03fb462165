"""Declared schemas for every table the jobs read or write.

Files are never read with schema inference: a bad field in one landed file
must not change the types seen by every other file.
"""

from pyspark.sql import types as T

# Raw readings as landed: the reading time is still text.
RAW_READING = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

RAW_READINGS_TABLE = T.StructType(RAW_READING.fields + [T.StructField("ds", T.DateType())])

# One landed JSON element, every field captured as text so that one odd value
# (a quoted number, a bare NaN) never invalidates the whole file.
LANDED_ELEMENT = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("status", T.StringType()),
])

LANDING_FILES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("ds", T.DateType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("payload", T.StringType(), False),
])

# Staged CSV rows exactly as text, bound by header name.
STAGED_TEXT = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("temperature_f", T.StringType()),
])

STAGED_READINGS_TABLE = T.StructType(STAGED_TEXT.fields + [T.StructField("ds", T.DateType())])

# The loaded readings table, partitioned by ds.
SENSOR_READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("temperature_c", T.FloatType()),
    T.StructField("temperature_f", T.FloatType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ds", T.DateType()),
])

# What the ingest stream writes on all its routes.
STREAMED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("temperature_c", T.FloatType()),
    T.StructField("temperature_f", T.FloatType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("ds", T.DateType()),
    T.StructField("stream_batch", T.LongType()),
])

READING_COLUMNS = ["sensor_id", "timestamp", "temperature_c", "temperature_f", "ds"]

CUSTOMERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("income", T.IntegerType()),
    T.StructField("loan_amt", T.IntegerType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("grade", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("income", T.StringType()),
    T.StructField("loan_amt", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

SCORE_REPLIES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# A scoring request as the scoring service accepts it.
SCORE_REQUEST = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("income", T.LongType()),
    T.StructField("loan_amt", T.LongType()),
])

# A scoring response row.
SCORE_RESPONSE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("grade", T.StringType()),
])

# The log of scores applied to customers, one row per score.
SCORE_HISTORY = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("previous_score", T.IntegerType()),
    T.StructField("previous_grade", T.StringType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("grade", T.StringType()),
    T.StructField("applied_at", T.TimestampType()),
])

# As stored: it also tells replies of one call and instant apart, and names the write.
SCORE_HISTORY_TABLE = T.StructType(SCORE_HISTORY.fields + [
    T.StructField("body_hash", T.StringType()),
    T.StructField("body_no", T.IntegerType()),
    T.StructField("write_id", T.StringType()),
])

# When the renewal job scored which customer.
SCORING_TIMES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])

TABLES = {
    "raw_readings": RAW_READINGS_TABLE,
    "landing_files": LANDING_FILES,
    "staged_readings": STAGED_READINGS_TABLE,
    "sensor_readings": SENSOR_READINGS,
    "loaded_readings": SENSOR_READINGS,
    "customers": CUSTOMERS,
    "score_requests": SCORE_REQUESTS,
    "score_replies": SCORE_REPLIES,
}
