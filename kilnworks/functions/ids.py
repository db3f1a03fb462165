"""Entity key formats: sensors ``SENSOR_<n>`` and customers ``C<nnn>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'SENSOR_' and a decimal number without leading zeros.
SENSOR_ID_PATTERN = r"^SENSOR_(0|[1-9][0-9]*)\z"
# 'C' and exactly three digits, or four or more digits not starting with 0.
CUSTOMER_ID_PATTERN = r"^C([0-9]{3}|[1-9][0-9]{3,})\z"


def format_entity_id(n: Column | str, prefix: str, width: int = 0) -> Column:
    """``prefix`` and ``n`` zero-padded to at least ``width`` digits (never cut)."""
    c = F.col(n) if isinstance(n, str) else n
    if width <= 0:
        return F.concat(F.lit(prefix), c.cast("string"))
    return F.format_string(f"{prefix}%0{width}d", c.cast("long"))


def is_sensor_id(c: Column | str) -> Column:
    """True when the key follows the sensor format; NULL keys give false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(SENSOR_ID_PATTERN), F.lit(False))


def is_customer_id(c: Column | str) -> Column:
    """True when the key follows the customer format; NULL keys give false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(CUSTOMER_ID_PATTERN), F.lit(False))
