"""Explicit schemas for all inputs, mapping column names to SQL types. Nothing is inferred from text."""

from __future__ import annotations

from collections.abc import Mapping

SchemaSpec = Mapping[str, str]

# The 29 fields of a flight line, in file order.
FLIGHT_SCHEMA = {
    "flight_year": "int",
    "flight_month": "int",
    "day_of_month": "int",
    "day_of_week": "int",
    "dep_time": "int",
    "sched_dep_time": "int",
    "arr_time": "int",
    "sched_arr_time": "int",
    "carrier": "string",
    "flight_num": "string",
    "tail_num": "string",
    "elapsed": "int",
    "sched_elapsed": "int",
    "air_time": "int",
    "arr_delay": "int",
    "dep_delay": "int",
    "origin": "string",
    "dest": "string",
    "distance": "int",
    "taxi_in": "int",
    "taxi_out": "int",
    "cancelled": "int",
    "cancellation_code": "string",
    "diverted": "int",
    "carrier_delay": "int",
    "weather_delay": "int",
    "nas_delay": "int",
    "security_delay": "int",
    "late_aircraft_delay": "int",
}
FLIGHT_TABLE_SCHEMA = {"record_id": "bigint", **FLIGHT_SCHEMA}

CALENDAR_COLUMNS = ("flight_year", "flight_month", "day_of_month", "day_of_week")
CLOCK_COLUMNS = ("dep_time", "sched_dep_time", "arr_time", "sched_arr_time")
DELAY_COLUMNS = ("arr_delay", "dep_delay")
ROUTE_COLUMNS = ("origin", "dest", "carrier")

# The subset of flight columns used by the sorts, joins and file conversions.
DELAY_RECORD_SCHEMA = {
    name: FLIGHT_SCHEMA[name]
    for name in (*CALENDAR_COLUMNS, *DELAY_COLUMNS, *ROUTE_COLUMNS)
}

# The natural key that identifies a flight across duplicates and corrections.
FLIGHT_KEY = ("flight_date", "carrier", "flight_num", "origin")

AIRPORT_SCHEMA = {
    "iata": "string",
    "airport": "string",
    "city": "string",
    "state_code": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}
CARRIER_SCHEMA = {"code": "string", "description": "string"}

# The nine fields of an enrolment line, in file order.
ENROLMENT_SCHEMA = {
    "uid": "string",
    "nickname": "string",
    "birthdate": "string",
    "gender": "string",
    "district": "string",
    "last_login_time": "string",
    "term_id": "string",
    "course_id": "string",
    "select_date": "string",
}

# Raw lines stored as a table. line_id increases in source order.
LINE_TABLE_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
    "line": "string",
}


def to_ddl(schema: SchemaSpec) -> str:
    """Convert a schema to a Spark DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def parse_schema(text: str) -> dict[str, str]:
    """Parse a schema from its command-line form, such as ``a:int,b:string``."""
    fields = [field.strip().partition(":") for field in text.split(",") if field]
    return {name: data_type or "string" for name, _, data_type in fields}
