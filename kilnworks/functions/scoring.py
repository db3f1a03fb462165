"""The credit-score formula and strict request-field parsing, as Column expressions.

score = min(base + income_bonus, 990) with no lower bound, where
income_bonus = floor(income / 1000) * 10 and base is a repeatable number from
300 to 600 drawn from a hash of the seed and the customer key. Grades: 'A'
from 800, 'B' from 600, else 'C'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default seed of the repeatable base score.
DEFAULT_SEED = 42
# Highest credit score the formula gives.
SCORE_CAP = 990
# The base score is uniform on [BASE_LOW, BASE_LOW + BASE_SPAN - 1] = [300, 600].
BASE_LOW = 300
BASE_SPAN = 301
# Grade bands: (grade, lowest score), best first; lower scores get 'C'.
GRADE_BANDS = (("A", 800), ("B", 600))
LOWEST_GRADE = "C"

# An integer field: optional minus and ASCII digits, nothing else.
STRICT_INT_PATTERN = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int_text(text: Column | str) -> Column:
    """True when text is an optional minus and ASCII digits (no spaces,
    point, exponent, sign '+' or separators). NULL text gives false."""
    return F.coalesce(_col(text).rlike(STRICT_INT_PATTERN), F.lit(False))


def strict_long(text: Column | str) -> Column:
    """BIGINT from strictly integer text within the 64-bit range, else NULL."""
    t = _col(text)
    return F.when(strict_int_text(t), t.try_cast("bigint"))


def floor_div(x: Column | str, d: int) -> Column:
    """Exact floor division of a 64-bit integer by a positive constant.

    ``div`` truncates toward zero and a double division loses precision above
    2**53, so negatives are computed as -((-(x + 1)) div d) - 1, which cannot
    overflow.
    """
    if d <= 0:
        raise ValueError("divisor must be positive")
    v = _col(x).cast("long")
    dd = F.lit(d).cast("long")
    return (F.when(v >= 0, F.call_function("div", v, dd))
            .otherwise(-F.call_function("div", -(v + F.lit(1)), dd) - F.lit(1)))


def income_bonus(income: Column | str) -> Column:
    """Ten points per whole 1,000 of income, by floor division (-1 gives -10)."""
    return floor_div(income, 1000) * F.lit(10)


def base_score(user_id: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Repeatable integer in [300, 600] for a customer key and seed.

    h is the first 8 hex digits of MD5('<seed>:score:<user_id>') read as an
    unsigned number; base = 300 + h mod 301. The same key and seed always give
    the same base, whatever the partitioning or retry.
    """
    key = F.concat(F.lit(f"{seed}:score:"), _col(user_id))
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return (F.lit(BASE_LOW) + F.pmod(h, F.lit(BASE_SPAN))).cast("int")


def credit_score(income: Column | str, base: Column) -> Column:
    """min(base + income_bonus, 990) as BIGINT, no lower bound; NULL when either is NULL."""
    total = base.cast("long") + income_bonus(income)
    return F.when(total.isNotNull(), F.least(total, F.lit(SCORE_CAP).cast("long")))


def stored_score(score: Column) -> Column:
    """A BIGINT score as the INT that tables hold; scores below its range become its minimum."""
    return F.greatest(score, F.lit(-(2 ** 31)).cast("long")).cast("int")


def credit_grade(score: Column | str) -> Column:
    """'A' from 800, 'B' from 600, 'C' below; NULL for a NULL score."""
    s = _col(score)
    expr = None
    for grade, low in GRADE_BANDS:
        expr = (F.when(s >= low, F.lit(grade)) if expr is None
                else expr.when(s >= low, F.lit(grade)))
    return expr.when(s.isNotNull(), F.lit(LOWEST_GRADE))
