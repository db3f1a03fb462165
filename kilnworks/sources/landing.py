"""Decode landed sensor files.

A landing file holds readings either as one JSON array (on one line or
pretty-printed over many) or as JSON Lines, one object per line. Anything else
(a truncated array, error text, an empty file) yields no readings and is
reported as ``invalid``. Each element is captured field by field as text so
that a quoted number, a bare ``NaN`` or an element that isn't an object never
spoils the rest. Only real JSON counts: single-quoted text doesn't.

Decoding is a projection over the payload column followed by an explode, so
it runs inside the scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnworks.functions.readings import (
    anomaly_reason, celsius_to_fahrenheit, is_normal, parse_reading_time,
)
from kilnworks.operators.staging import number_text
from kilnworks.schemas import LANDED_ELEMENT

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

_SPACE = " \t\r\n"


def _strip(c: Column) -> Column:
    return F.trim(c, F.lit(_SPACE))


def _only(values: Column) -> Column:
    """The single value of an array. JSON text is parsed inside brackets of its own, where
    anything after the first value breaks the array or adds to it."""
    return F.when(F.size(values) == 1, values[0])


def _element_of(value: Column) -> Column:
    """The reading in a JSON value of any kind, as :data:`LANDED_ELEMENT`; null unless an object."""
    def text(name: str) -> Column:
        field = F.try_variant_get(value, f"$.{name}", "variant")
        plain = F.try_variant_get(value, f"$.{name}", "string")
        bare_nan = (plain == "NaN") & (F.schema_of_variant(field) == "DOUBLE")
        return F.when(bare_nan, '"NaN"').otherwise(plain)

    return F.when(F.schema_of_variant(value).startswith("OBJECT"),
                  F.struct(*(text(name).alias(name) for name in LANDED_ELEMENT.names)))


def with_decoded_payload(files: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``layout`` and ``elements`` decoded from the payload column.

    ``layout`` is 'array' when the whole payload is one JSON array, 'lines' when
    every non-empty line is one JSON object, else 'invalid'. ``elements`` is the
    array of text-valued reading structs, null for array elements that aren't
    objects (empty when invalid). Each step is its own projection so that the
    array parse runs once per payload. Arrays that hold anything but objects are
    parsed again, value by value, and lines only for payloads that are not an array.
    """
    p = F.col(payload)
    body = _strip(p)
    looks_like_array = body.startswith("[") & body.endswith("]")

    def array_of(element: T.DataType) -> Column:
        return _only(F.from_json(F.concat(F.lit("["), p, F.lit("]")),
                                 T.ArrayType(T.ArrayType(element)), _JSON_OPTIONS))

    out = files.withColumn("_arr", F.when(looks_like_array, array_of(LANDED_ELEMENT)))
    out = out.withColumn("_arr", F.when(F.col("_arr").isNotNull(), F.col("_arr")).when(
        looks_like_array, F.transform(array_of(T.VariantType()), _element_of)))
    lines = F.filter(F.transform(F.split(p, "\n"), _strip), lambda line: line != "")
    out = out.withColumn("_lines", F.when(F.col("_arr").isNull(), F.transform(
        lines, lambda line: F.struct(
            (line.startswith("{") & line.endswith("}")).alias("shaped"),
            _only(F.from_json(F.concat(F.lit("["), line, F.lit("]")),
                              T.ArrayType(LANDED_ELEMENT), _JSON_OPTIONS)).alias("rec")))))
    out = out.withColumn("_is_lines", F.coalesce(
        (F.size("_lines") > 0) & F.forall(
            "_lines", lambda x: x["shaped"] & x["rec"].isNotNull()),
        F.lit(False)))
    line_elements = F.transform("_lines", lambda x: F.struct(
        *[x["rec"][f.name].alias(f.name) for f in LANDED_ELEMENT.fields]))
    empty = F.array().cast(T.ArrayType(LANDED_ELEMENT))
    is_array = F.col("_arr").isNotNull()
    return (out.withColumn("layout", F.when(is_array, F.lit("array"))
                           .when(F.col("_is_lines"), F.lit("lines"))
                           .otherwise(F.lit("invalid")))
            .withColumn("elements", F.when(is_array, F.col("_arr"))
                        .when(F.col("_is_lines"), line_elements)
                        .otherwise(empty))
            .drop("_arr", "_lines", "_is_lines"))


def landed_temperature(text: Column | str) -> Column:
    """Temperature from a captured JSON value: numbers and quoted numbers convert,
    a bare NaN (captured with quote marks, unlike quoted text) stays NaN, JSON null
    stays NULL, other text gives NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t == '"NaN"', F.lit(float("nan"))).otherwise(number_text(t))


def explode_readings(decoded: DataFrame, keep: list[str] | None = None,
                     position: bool = False) -> DataFrame:
    """One row per landed reading: ``keep`` columns plus typed reading fields.

    sensor_id and status are kept as text; the reading time is parsed strictly
    (NULL unless exactly ``yyyy-MM-dd HH:mm:ss``) and temperature converted by
    :func:`landed_temperature`. Files without readings give no rows.
    """
    keep = list(keep or [])
    # A plain posexplode makes Spark test the array, and so decode the payload, twice.
    exploded = decoded.select(*keep, F.posexplode_outer("elements").alias("_pos", "_e")).where(
        F.col("_e").isNotNull())
    cols = [F.col(c) for c in keep]
    if position:
        cols.append((F.col("_pos") + 1).cast("int").alias("position"))
    cols += [
        F.col("_e.sensor_id").alias("sensor_id"),
        F.col("_e.timestamp").alias("timestamp_text"),
        parse_reading_time(F.col("_e.timestamp")).alias("timestamp"),
        landed_temperature(F.col("_e.temperature")).alias("temperature"),
        F.col("_e.status").alias("status"),
    ]
    return exploded.select(*cols)


def routed_readings(deliveries: DataFrame) -> DataFrame:
    """Every reading of the deliveries on its route, and undecodable deliveries with their payload."""
    unreadable = F.col("layout") == "invalid"
    # One blank reading stands for a delivery that can't be read.
    blank = F.array(F.struct(*(F.lit(None).cast("string").alias(name) for name in LANDED_ELEMENT.names)))
    decoded = with_decoded_payload(deliveries).withColumns({
        "payload": F.when(unreadable, F.col("payload")),
        "elements": F.when(unreadable, blank).otherwise(F.col("elements"))})
    invalid, normal = F.col("payload").isNotNull(), is_normal("temperature")
    rows = explode_readings(decoded, keep=["file_name", "ds", "landed_at", "payload"])
    celsius = F.when(normal, F.col("temperature").cast("float"))
    fahrenheit = F.when(normal, celsius_to_fahrenheit("temperature").cast("float"))
    return rows.select(
        "file_name", "landed_at", "sensor_id", "timestamp", "temperature",
        celsius.alias("temperature_c"), fahrenheit.alias("temperature_f"),
        F.when(invalid, "payload is neither a JSON array nor JSON Lines")
        .when(~normal, anomaly_reason("temperature")).alias("reason"), "payload",
        F.when(invalid, "invalid").when(normal, "normal").otherwise("anomaly").alias("route"), "ds")


def _pick_delivery(files: DataFrame, pick) -> DataFrame:
    chosen = files.groupBy(F.col("file_name").alias("_chosen_name")).agg(
        pick("landed_at").alias("_chosen_at"))
    cond = [F.col("file_name") == F.col("_chosen_name"),
            F.col("landed_at") == F.col("_chosen_at")]
    return files.join(chosen, cond, "left_semi")


def latest_deliveries(files: DataFrame) -> DataFrame:
    """Keep, per file_name, only the delivery that landed last.

    Only (file_name, landed_at) is aggregated - the payload is not read for
    it - and the result is semi-joined back; adaptive execution broadcasts the
    small side when it is small at run time, so payloads do not move. Rows
    equal in (file_name, landed_at) are copies and the table holds no row
    twice, so one delivery remains per file.
    """
    return _pick_delivery(files, F.max)


def first_deliveries(files: DataFrame) -> DataFrame:
    """Keep, per file_name, only the delivery that landed first."""
    return _pick_delivery(files, F.min)


# Landing file names carry the run date: sensor_data_<yyyyMMdd>[_<seq>].json
LANDING_NAME_DATE = r"sensor_data_([0-9]{8})(_[0-9]+)?\.json$"


def _deliveries_from_files(files: DataFrame) -> DataFrame:
    name = F.col("_metadata.file_name")
    return files.select(
        name.alias("file_name"),
        F.try_to_date(F.regexp_extract(name, LANDING_NAME_DATE, 1), "yyyyMMdd").alias("ds"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"))


def read_landing_folder(spark, folder: str) -> DataFrame:
    """Landed JSON files of a folder as deliveries ``(file_name, ds, landed_at,
    payload)``: each file is read whole (any layout), its run date taken from
    its name and its landing time from the file's modification time."""
    return _deliveries_from_files(spark.read.text(folder, wholetext=True))


def stream_landing_folder(spark, folder: str, max_files_per_trigger: int | None = None
                          ) -> DataFrame:
    """The same deliveries as a stream of newly landed files. A file source
    never reads a path twice, so a redelivery under the same name is ignored,
    which is the first-delivery rule."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _deliveries_from_files(reader.text(folder, wholetext=True))
