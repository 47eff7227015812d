"""DuckDB SQL fragments shared by several queries."""

from __future__ import annotations

from layover.functions.parsing import DECIMAL_PATTERN
from layover.schemas import ENROLMENT_SCHEMA, FLIGHT_SCHEMA


def int_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INT) END"


def text_sql(text: str) -> str:
    return f"nullif(nullif({text}, ''), 'NA')"


def trimmed_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def upper_sql(text: str) -> str:
    """Build SQL to uppercase with full Unicode case mapping, which differs from DuckDB's for the sharp s."""
    return f"upper(replace({text}, 'ß', 'ss'))"


def padded_sql(value: str, width: int) -> str:
    return (
        f"lpad({value}::VARCHAR, greatest({width}, length({value}::VARCHAR))::INT, '0')"
    )


def share_sql(condition: str) -> str:
    """Build SQL for the share of a group's rows matching a condition, rounded half to even to four decimals."""
    scaled_count = f"(count(*) FILTER ({condition}) * 10000)"
    quotient = f"({scaled_count} // count(*))"
    twice_remainder = f"(2 * ({scaled_count} % count(*)))"
    rounds_up = f"{twice_remainder} > count(*) OR ({twice_remainder} = count(*) AND {quotient} % 2 = 1)"
    return f"({quotient} + ({rounds_up})::INT)::DOUBLE / 10000"


def decimals_sql(count: int, separator: str) -> str:
    """Build a regex that matches a fixed number of delimited decimals."""
    return f"({DECIMAL_PATTERN}{separator}){{{count - 1}}}{DECIMAL_PATTERN}"


FLIGHT_DATE_SQL = "make_date(flight_year, flight_month, day_of_month)"


def flight_timestamps_sql(flights: str) -> str:
    """Build a subquery that adds ``flight_date`` and the ``left_at`` and ``landed_at`` timestamps."""

    def hhmm_to_minutes(column: str) -> str:
        is_valid = f"{column} BETWEEN 0 AND 2400 AND {column} % 100 < 60"
        return f"CASE WHEN {is_valid} THEN {column}::BIGINT // 100 * 60 + {column} % 100 END"

    def adjust_day(minute: str, expected: str) -> str:
        return f"coalesce({expected} + 720 - (({expected} + 720 - {minute}) % 1440 + 1440) % 1440, {minute})"

    return f"""(
SELECT *, TRY({FLIGHT_DATE_SQL}) AS flight_date, {hhmm_to_minutes("sched_dep_time")} AS planned,
    coalesce({adjust_day(hhmm_to_minutes("dep_time"), "planned + coalesce(dep_delay, 0)")}, planned + dep_delay) AS leaves,
    coalesce(leaves, planned) + coalesce(elapsed, sched_elapsed, 480) AS due,
    flight_date + to_minutes(leaves) AS left_at,
    flight_date + to_minutes({adjust_day(hhmm_to_minutes("arr_time"), "due")}) AS landed_at
FROM {flights})"""


DELAY_RECORD_COLUMNS_SQL = """flight_year, flight_month, day_of_month, day_of_week,
    coalesce(arr_delay, 0) AS arr_delay, coalesce(dep_delay, 0) AS dep_delay, origin, dest, carrier"""

STATUS_SQL = """CASE WHEN dep_delay > 0 THEN 'DelayedDep' ELSE 'OnTimeDep' END
    || CASE WHEN arr_delay > 0 THEN 'DelayedArr' ELSE 'OnTimeArr' END"""

_TYPED_FLIGHT_FIELDS_SQL = ",\n".join(
    f"{(int_sql if data_type == 'int' else text_sql)(f'f[{position}]')} AS {name}"
    for position, (name, data_type) in enumerate(FLIGHT_SCHEMA.items(), start=1)
)

# Every flight line with its raw field array f, typed columns and validation result (line_class).
CLASSIFIED_FLIGHT_LINES_SQL = f"""(
SELECT *, CASE
    WHEN line = '' THEN 'empty'
    WHEN lower(f[1]) = 'year' THEN 'header'
    WHEN len(f) <> 29 THEN 'wrong_width'
    WHEN flight_year BETWEEN 1900 AND 2099 AND day_of_week BETWEEN 1 AND 7
        AND TRY({FLIGHT_DATE_SQL}) IS NOT NULL THEN 'valid'
    ELSE 'bad_date' END AS line_class
FROM (SELECT *, {_TYPED_FLIGHT_FIELDS_SQL}
      FROM (SELECT *, string_split(line, ',') AS f FROM flight_lines)))"""

VALID_FLIGHT_LINES_SQL = (
    f"(SELECT * FROM {CLASSIFIED_FLIGHT_LINES_SQL} WHERE line_class = 'valid')"
)

_ENROLMENT_FIELDS_SQL = ", ".join(
    f"f[{n}] AS {name}" for n, name in enumerate(ENROLMENT_SCHEMA, start=1)
)

VALID_ENROLMENTS_SQL = f"""(
SELECT {_ENROLMENT_FIELDS_SQL}
FROM (SELECT string_split(rtrim(line, ','), ',') AS f FROM enrolment_lines) WHERE len(f) = 9)"""

TEXT_WORDS_SQL = r"(SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)"

AIRPORT_NAMES_SQL = """(
SELECT iata, replace(airport, ',', '') AS name FROM airports
QUALIFY row_number() OVER (PARTITION BY iata ORDER BY line_id DESC) = 1)"""

CARRIER_NAMES_SQL = f"""(
SELECT lower({trimmed_sql("code")}) AS carrier_key,
    last({upper_sql(trimmed_sql("description"))} ORDER BY line_id) AS name
FROM carriers GROUP BY 1)"""
