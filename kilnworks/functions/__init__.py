"""Column expressions shared by the jobs. All run inside the JVM."""

from kilnworks.functions.readings import (
    anomaly_reason, celsius_to_fahrenheit, is_normal, parse_reading_time,
    render_reading_time, with_round_half_even, NORMAL_LIMIT, READING_TIME_FORMAT,
)
from kilnworks.functions.scoring import (
    base_score, credit_grade, credit_score, floor_div, income_bonus, strict_long,
    strict_int_text, DEFAULT_SEED, SCORE_CAP,
)
from kilnworks.functions.dates import run_date_keys, shift_run_date
from kilnworks.functions.ids import format_entity_id, is_customer_id, is_sensor_id

__all__ = [
    "anomaly_reason", "celsius_to_fahrenheit", "is_normal", "parse_reading_time",
    "render_reading_time", "with_round_half_even", "NORMAL_LIMIT", "READING_TIME_FORMAT",
    "base_score", "credit_grade", "credit_score", "floor_div", "income_bonus",
    "strict_long", "strict_int_text", "DEFAULT_SEED", "SCORE_CAP",
    "run_date_keys", "shift_run_date",
    "format_entity_id", "is_customer_id", "is_sensor_id",
]
