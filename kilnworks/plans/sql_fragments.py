"""DuckDB SQL fragments shared by the reference SQL of the reports.

The reference SQL states what a report returns in a second engine; the tests
run it over the same tables and compare results with the Spark job.
"""

# Strict reading-time parse: exactly yyyy-MM-dd HH:mm:ss naming a real time.
READING_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
    "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")

# The anomaly rule: a number below 100 (NULL and NaN are never normal).
NORMAL_SQL = "({c} < 100 AND NOT isnan({c}))"

# Strict integer text within the 64-bit range, else NULL.
STRICT_LONG_SQL = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN try_cast({c} AS BIGINT) END"

# Repeatable base score from the first 8 hex digits of MD5('42:score:' || key).
BASE_SCORE_SQL = "CAST(300 + ('0x' || substr(md5('42:score:' || {c}), 1, 8))::BIGINT % 301 AS INTEGER)"

# Ten points per whole 1,000 of income, floor division.
INCOME_BONUS_SQL = "CAST(floor({c} / 1000) * 10 AS BIGINT)"


def reading_time(c: str) -> str:
    return READING_TIME_SQL.format(c=c)


def normal(c: str) -> str:
    return NORMAL_SQL.format(c=c)


def strict_long(c: str) -> str:
    return STRICT_LONG_SQL.format(c=c)


def base_score(c: str) -> str:
    return BASE_SCORE_SQL.format(c=c)


def income_bonus(c: str) -> str:
    return INCOME_BONUS_SQL.format(c=c)


def credit_score(income: str, user_id: str) -> str:
    return f"CAST(least({base_score(user_id)} + {income_bonus(income)}, 990) AS INTEGER)"


def grade(score: str) -> str:
    return (f"CASE WHEN {score} >= 800 THEN 'A' WHEN {score} >= 600 THEN 'B' "
            f"WHEN {score} IS NOT NULL THEN 'C' END")


# Landing payload decoding in DuckDB. Its JSON reader rejects a bare NaN, so
# bare NaN tokens are quoted first (a quoted "NaN" converts to NaN as well).
_FIX_NAN = r"""regexp_replace({c}, '(^|[\[,:]\s*)NaN(\s*[\],}}]|$)', '\1"NaN"\2', 'g')"""
_WS = "' ' || chr(9) || chr(13) || chr(10)"


def landing_decode(source: str) -> str:
    """CTEs ending in ``readings``: one row per element of every row of
    ``source`` (a SELECT over landing files), with the layout of its file.

    A payload is an 'array' when it is one JSON array of objects, 'lines' when
    every non-empty line is a JSON object, else 'invalid' (no elements).
    """
    return f"""
src AS ({source}),
f AS (
  SELECT *, {_FIX_NAN.format(c='payload')} AS fixed, trim(payload, {_WS}) AS body FROM src),
a AS (
  SELECT *, CASE WHEN NOT (starts_with(body, '[') AND ends_with(body, ']')) THEN false
                 WHEN NOT json_valid(fixed) THEN false
                 WHEN json_type(fixed) <> 'ARRAY' THEN false
                 ELSE coalesce(list_bool_and(list_transform(CAST(fixed AS JSON[]),
                          lambda x: json_type(x) = 'OBJECT')), true) END AS is_array
  FROM f),
l AS (
  SELECT *, CASE WHEN NOT is_array THEN list_transform(list_filter(list_transform(
                   string_split(payload, chr(10)), lambda x: trim(x, {_WS})), lambda x: x <> ''),
                   lambda x: {_FIX_NAN.format(c='x')}) END AS lines
  FROM a),
k AS (
  SELECT *, CASE WHEN is_array THEN 'array'
                 WHEN len(lines) > 0 AND list_bool_and(list_transform(lines, lambda x:
                      CASE WHEN NOT (starts_with(x, '{{') AND ends_with(x, '}}')) THEN false
                           WHEN NOT json_valid(x) THEN false
                           ELSE json_type(x) = 'OBJECT' END)) THEN 'lines'
                 ELSE 'invalid' END AS layout
  FROM l),
decoded AS (
  SELECT file_name, ds, landed_at, layout,
         CASE WHEN layout = 'array' THEN CAST(fixed AS JSON[])
              WHEN layout = 'lines' THEN CAST(lines AS JSON[])
              ELSE CAST([] AS JSON[]) END AS elements
  FROM k),
exploded AS (
  SELECT file_name, ds, landed_at, unnest(elements) AS el FROM decoded),
readings AS (
  SELECT file_name, ds, landed_at, el ->> 'sensor_id' AS sensor_id,
         {reading_time("el ->> 'timestamp'")} AS "timestamp",
         TRY_CAST(el ->> 'temperature' AS DOUBLE) AS temperature,
         el ->> 'status' AS status
  FROM exploded)
"""


# The delivery of each file that landed last, or first.
LATEST_DELIVERY_SQL = ("SELECT * FROM landing_files QUALIFY row_number() OVER "
                       "(PARTITION BY file_name ORDER BY landed_at DESC) = 1")
FIRST_DELIVERY_SQL = ("SELECT * FROM landing_files QUALIFY row_number() OVER "
                      "(PARTITION BY file_name ORDER BY landed_at) = 1")
