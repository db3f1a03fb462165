"""Reading-level expressions: the anomaly rule, unit conversion, times, rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Readings at or above this temperature (degrees Celsius) are anomalies.
NORMAL_LIMIT = 100.0

# Wall-clock format of reading times, to the second.
READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_normal(temperature: Column | str, limit: float = NORMAL_LIMIT) -> Column:
    """True for a real number below ``limit``; NULL and NaN are never normal.

    Always returns true or false (never NULL), so ``~is_normal`` selects the
    complement exactly.
    """
    t = _col(temperature)
    return F.coalesce(t.isNotNull() & ~F.isnan(t) & (t < F.lit(limit)), F.lit(False))


def anomaly_reason(temperature: Column | str, limit: float = NORMAL_LIMIT) -> Column:
    """'missing', 'nan' or 'high' for anomalies, NULL for normal readings."""
    t = _col(temperature)
    return (F.when(t.isNull(), F.lit("missing"))
            .when(F.isnan(t), F.lit("nan"))
            .when(t >= F.lit(limit), F.lit("high")))


def celsius_to_fahrenheit(celsius: Column | str) -> Column:
    """Fahrenheit in double, multiplying by 9, dividing by 5, then adding 32.

    The order matters: ``c * 1.8 + 32`` rounds differently for many inputs.
    """
    c = _col(celsius).cast("double")
    return c * F.lit(9) / F.lit(5) + F.lit(32)


def parse_reading_time(text: Column | str) -> Column:
    """TIMESTAMP_NTZ from text of exactly ``yyyy-MM-dd HH:mm:ss``, else NULL.

    Two-digit fields and one space are required, and the text must name a real
    calendar time. The value is never shifted by a time zone: the strict parse
    only validates, and the zone-free parse runs on validated text alone.
    """
    t = _col(text)
    fmt = F.lit(READING_TIME_FORMAT)
    valid = (F.length(t) == len("2026-01-01 00:00:00")) & F.try_to_timestamp(t, fmt).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(t, fmt))


def render_reading_time(ts: Column | str) -> Column:
    """Format a timestamp back to ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(ts), READING_TIME_FORMAT)


def with_round_half_even(df: DataFrame, source: str, target: str, digits: int = 2
                         ) -> DataFrame:
    """Add ``target``: ``source`` rounded to ``digits`` decimals from its exact
    binary value.

    The result is the double nearest to the multiple of 10**-digits that is
    nearest to the exact value, exact ties going to the even last digit (the
    rule of Python's ``round``). ``bround`` rounds the shortest decimal text
    instead, so 2.675 (really 2.67499999...) gives 2.68 there and 2.67 here.

    The double is split into an integer mantissa m and a power of two,
    |x| = m * 2**-s, and the rounding is done on m * 10**digits in 64-bit
    integers. Each intermediate is its own projection so that Catalyst keeps
    it computed once instead of copying it into every use. NULL stays NULL,
    NaN and infinities are returned unchanged.
    """
    if not 0 <= digits <= 3:
        raise ValueError("digits must be between 0 and 3")
    scale = 10 ** digits
    x = F.col(source).cast("double")
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))) & (x != 0)
    tmp = ["_rh_a", "_rh_e", "_rh_m0", "_rh_s", "_rh_p", "_rh_q"]
    out = df.withColumn("_rh_a", F.when(finite, F.abs(x)))
    out = out.withColumn("_rh_e", F.floor(F.log2("_rh_a")).cast("int"))
    out = out.withColumn("_rh_m0", F.col("_rh_a") * F.pow(
        F.lit(2.0), (F.lit(52) - F.col("_rh_e")).cast("double")))
    # log2 can be off by one next to a power of two; fix the shift so that
    # 2**52 <= m < 2**53.
    s0 = F.lit(52) - F.col("_rh_e")
    out = out.withColumn("_rh_s", F.when(F.col("_rh_m0") >= F.lit(2.0 ** 53), s0 - 1)
                         .when(F.col("_rh_m0") < F.lit(2.0 ** 52), s0 + 1).otherwise(s0))
    s = F.col("_rh_s")
    shifted = s.between(1, 62)
    out = out.withColumn("_rh_p", F.when(shifted, (F.col("_rh_a") * F.pow(
        F.lit(2.0), s.cast("double"))).cast("long") * F.lit(scale)))
    out = out.withColumn("_rh_q", F.call_function("shiftright", F.col("_rh_p"), s))
    p, q = F.col("_rh_p"), F.col("_rh_q")
    r = p - F.call_function("shiftleft", q, s)
    half = F.call_function("shiftleft", F.lit(1).cast("long"), s - 1)
    up = (r > half) | ((r == half) & (F.pmod(q, F.lit(2)) == 1))
    n = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    magnitude = (F.when(s <= 0, F.col("_rh_a"))              # already an integer
                 .when(s >= 63, F.lit(0.0))                  # below 2**-10: zero
                 .when(n < F.lit(2 ** 53), n.cast("double") / F.lit(float(scale)))
                 # n no longer exact as a double: divide as a wide decimal,
                 # whose conversion to double is correctly rounded.
                 .otherwise((n.cast("decimal(20,0)") / F.lit(scale).cast("decimal(20,0)"))
                            .cast("double")))
    signed = F.when(x < 0, -magnitude).otherwise(magnitude)
    return out.withColumn(target, F.when(F.col("_rh_a").isNull(), x).otherwise(signed)
                          ).drop(*tmp)
