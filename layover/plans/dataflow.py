"""Generic dataflow jobs applied to flight cancellations and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.jobs import dataflow as jobs
from layover.operators import columns, relational
from layover.plans.sql import trimmed_sql, upper_sql
from layover.plans.tables import load_flights, table_path
from layover.sources.masters import read_airports
from layover.workspace import scratch_path

# Cancellation reason codes: A = carrier, B = weather.
CARRIER_OR_WEATHER = ("A", "B")


def _build_cancellations_job(
    spark: SparkSession, data_dir: str, join_key: str
) -> jobs.JoinCount:
    return jobs.JoinCount(
        left=table_path(data_dir, "flights"),
        right=table_path(data_dir, "airports"),
        output=scratch_path(spark, "cancellations"),
        category="cancellation_code",
        left_key=join_key,
        right_key="iata",
    )


def filter_join_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join carrier and weather cancellations to origin airports and count joined rows per code."""
    job_config = _build_cancellations_job(spark, data_dir, "origin")
    return jobs.filter_join_count(spark, job_config, CARRIER_OR_WEATHER)


FILTER_JOIN_COUNT_SQL = """
SELECT cancellation_code AS category, count(*) AS pair_count
FROM flights JOIN airports ON origin = iata WHERE cancellation_code IN ('A', 'B') GROUP BY 1"""


def custom_filter_join_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter cancellations with a registered predicate, join destination airports and count per code."""
    job_config = _build_cancellations_job(spark, data_dir, "dest")
    return jobs.custom_filter_join_count(
        spark,
        job_config,
        lambda code: code in CARRIER_OR_WEATHER,
        "is_carrier_or_weather",
    )


CUSTOM_FILTER_JOIN_COUNT_SQL = """
SELECT cancellation_code AS category, count(*) AS pair_count
FROM flights JOIN airports ON dest = iata WHERE cancellation_code IN ('A', 'B') GROUP BY 1"""


def parameterized_join_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the filter-join-count job on returned shipments and on cancellations, and union the results."""

    def run_job(
        run_name: str, left_table: str, right_table: str, settings: str
    ) -> DataFrame:
        inputs = [
            f"left={table_path(data_dir, left_table)}",
            f"right={table_path(data_dir, right_table)}",
        ]
        parameters = [
            *inputs,
            f"output={scratch_path(spark, run_name)}",
            *settings.split(),
        ]
        counts = jobs.parameterized_join_count(spark, parameters)
        return counts.select(F.lit(run_name).alias("run_name"), "*")

    shipment_settings = (
        "category=l_returnflag values=A,R left_key=l_orderkey right_key=o_orderkey"
    )
    cancellation_settings = (
        "category=cancellation_code values=A,B left_key=carrier right_key=code"
    )
    return run_job("shipments", "lineitem", "orders", shipment_settings).union(
        run_job("cancellations", "flights", "carriers", cancellation_settings)
    )


PARAMETERIZED_JOIN_COUNT_SQL = """
SELECT 'shipments' AS run_name, l_returnflag AS category, count(*) AS pair_count
FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE l_returnflag IN ('A', 'R') GROUP BY 2
UNION ALL
SELECT 'cancellations', cancellation_code, count(*)
FROM flights JOIN carriers ON carrier = code WHERE cancellation_code IN ('A', 'B') GROUP BY 2"""


def macro_join_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join shipments with return flag A to parts and count the joined rows."""
    job_config = jobs.JoinCount(
        left=table_path(data_dir, "lineitem"),
        right=table_path(data_dir, "part"),
        output=scratch_path(spark, "shipments"),
        category="l_returnflag",
        left_key="l_partkey",
        right_key="p_partkey",
    )
    return jobs.macro_join_count(spark, job_config, criterion="A")


MACRO_JOIN_COUNT_SQL = """
SELECT l_returnflag AS category, count(*) AS pair_count
FROM lineitem JOIN part ON l_partkey = p_partkey WHERE l_returnflag = 'A' GROUP BY 1"""


def split_by_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split flights by cancellation code into outputs A, B, C and default D, then read them back."""
    routed_flights = jobs.split_by_predicates(
        spark,
        table_path(data_dir, "flights"),
        scratch_path(spark, "branches"),
        branches=[f"{code}=cancellation_code = '{code}'" for code in "ABC"],
        otherwise="D",
        columns=["record_id", "cancellation_code", "distance"],
    )
    return routed_flights.select("record_id", "branch", "cancellation_code", "distance")


SPLIT_BY_PREDICATES_SQL = """
SELECT record_id,
    CASE WHEN cancellation_code IN ('A', 'B', 'C') THEN cancellation_code ELSE 'D' END AS branch,
    cancellation_code, distance
FROM flights"""


def selected_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights cancelled for carrier or weather reasons."""
    return relational.filter_in(
        load_flights(spark, data_dir), "cancellation_code", CARRIER_OR_WEATHER
    )


SELECTED_CANCELLATIONS_SQL = (
    "SELECT * FROM flights WHERE cancellation_code IN ('A', 'B')"
)


def overlapping_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union two overlapping subsets of flights, so each weather cancellation appears twice."""
    flights = load_flights(spark, data_dir).select(
        "flight_year", "cancellation_code", "distance"
    )
    return relational.union_all(
        relational.filter_in(flights, "cancellation_code", CARRIER_OR_WEATHER),
        relational.filter_in(flights, "cancellation_code", ["B"]),
    )


OVERLAPPING_CANCELLATIONS_SQL = """
SELECT flight_year, cancellation_code, distance FROM flights WHERE cancellation_code IN ('A', 'B')
UNION ALL
SELECT flight_year, cancellation_code, distance FROM flights WHERE cancellation_code = 'B'"""


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the overlapping cancellations and count the occurrences of each row."""
    return relational.deduplicate_with_counts(
        overlapping_cancellations(spark, data_dir)
    )


UNION_DISTINCT_SQL = f"""
SELECT *, count(*) AS copies FROM ({OVERLAPPING_CANCELLATIONS_SQL}) GROUP BY ALL"""


def flights_with_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join flights to the airport master data on origin, keeping all matches and columns."""
    airports = read_airports(spark, table_path(data_dir, "airports"))
    return relational.inner_join(
        load_flights(spark, data_dir), airports, "origin", "iata"
    )


FLIGHTS_WITH_ORIGINS_SQL = "SELECT * FROM flights JOIN airports ON origin = iata"


def any_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each aircraft had a carrier or weather cancellation in each month."""
    group_keys = ["tail_num", "flight_year", "flight_month"]
    predicate = F.col("cancellation_code").isin(*CARRIER_OR_WEATHER)
    return relational.any_match(load_flights(spark, data_dir), group_keys, predicate)


ANY_MATCH_SQL = """
SELECT tail_num, flight_year, flight_month,
    count(*) FILTER (cancellation_code IN ('A', 'B')) > 0 AS has_match
FROM flights GROUP BY 1, 2, 3"""


def top_n_by_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five aircraft by total arrival delay."""
    flights_path = table_path(data_dir, "flights")
    output_path = scratch_path(spark, "top-aircraft")
    return jobs.top_n_by_sum(
        spark, 5, flights_path, output_path, item="tail_num", value="arr_delay"
    )


TOP_N_BY_SUM_SQL = """
SELECT row_number() OVER (ORDER BY total DESC, tail_num)::INT AS place, tail_num, total
FROM (SELECT tail_num, sum(coalesce(arr_delay, 0))::BIGINT AS total
      FROM flights WHERE tail_num IS NOT NULL GROUP BY 1)
QUALIFY place <= 5"""


def normalized_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each flight's codes by removing quotes, trimming and uppercasing."""
    code_columns = ["carrier", "origin", "dest", "cancellation_code"]
    flights = load_flights(spark, data_dir).select("record_id", *code_columns)
    return columns.normalize_strings(
        flights, dict.fromkeys(code_columns, ("drop_quotes", "trim", "upper"))
    )


_UNQUOTED_CODE_SQL = (
    """replace(COLUMNS(['carrier', 'origin', 'dest', 'cancellation_code']), '"', '')"""
)

NORMALIZED_CODES_SQL = (
    f"SELECT record_id, {upper_sql(trimmed_sql(_UNQUOTED_CODE_SQL))} FROM flights"
)
