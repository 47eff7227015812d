from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from layover.jobs import dataflow as jobs
from layover.operators import relational, user_functions
from tests.builders import make_df, read_output_lines, write_files
from tests.comparison import assert_rows

LEFT = ["1,A,10", "1,A,20", "2,B,30", "3,C,40", "4,A,50", ",A,60", "2,a,70", "2,,80"]
RIGHT = ["7,x,1", "8,y,1", "9,z,2", "9,z,3", "9,z,"]


@pytest.fixture
def flow(tmp_path, out):
    left_path = write_files(tmp_path / "left", {"a.txt": LEFT})
    return jobs.JoinCount(
        left_path, write_files(tmp_path / "right", {"b.txt": RIGHT}), out
    )


def test_join_count_multiplies_duplicate_keys_and_ignores_null_keys(spark, flow):
    jobs.filter_join_count(spark, flow)
    assert sorted(read_output_lines(flow.output)) == ["A\t4", "B\t1"]


def test_join_count_handles_hot_key_without_materializing_pairs(spark):
    df = spark.range(3_000_000).select((F.col("id") % 1).alias("key"))
    assert_rows(relational.join_count(df, df, "key", "key", "key"), [(0, 9 * 10**12)])


def test_macro_join_count_accepts_custom_filter_value(spark, flow):
    assert_rows(jobs.macro_join_count(spark, flow, "C"), [("C", 1)])


def test_predicate_udf_receives_nulls_and_is_callable_from_sql(spark, flow):
    counts = jobs.custom_filter_join_count(
        spark, flow, lambda value: not value or value.islower(), "is_odd"
    )
    assert_rows(counts, [("a", 1), (None, 1)])
    assert_rows(spark.sql("SELECT is_odd('a'), is_odd('A')"), [(True, False)])


def test_parameters_are_bound_at_call_time(spark, flow):
    parameters = [
        f"left={flow.left}",
        f"right={flow.right}",
        f"output={flow.output}",
        "values=B,C",
    ]
    jobs.parameterized_join_count(spark, parameters)
    assert sorted(read_output_lines(flow.output)) == ["B\t1", "C\t1"]


@pytest.mark.parametrize(
    ("parameters", "complaint"),
    [
        (["left=a", "right=b"], "missing .* 'output'"),
        (["left=a", "right=b", "output=c", "colour=red"], "unexpected .* 'colour'"),
        (["left"], "name=value"),
    ],
)
def test_invalid_parameters_fail_before_reading_input(spark, parameters, complaint):
    with pytest.raises(ValueError, match=complaint):
        jobs.parameterized_join_count(spark, parameters)


def test_split_routes_rows_to_every_matching_branch(spark, flow):
    branches = ["first=a = 1", "small=c <= 30", "never=false"]
    jobs.split_by_predicates(
        spark, flow.left, flow.output, branches, layout=flow.left_layout
    )
    values_by_branch = {
        name: sorted(
            row.c
            for row in spark.read.parquet(f"{flow.output}/branch={name}").collect()
        )
        for name in ("first", "small", "never", "other")
    }
    assert values_by_branch == {
        "first": [10, 20],
        "small": [10, 20, 30],
        "never": [],
        "other": [40, 50, 60, 70, 80],
    }


def test_top_n_by_sum_ranks_by_total_across_files(spark, tmp_path, out):
    files = {
        f"{n}.txt": [f"local{n},10", "steady,4", "junk", "zero,NA", ",-1"]
        for n in range(3)
    }
    jobs.top_n_by_sum(spark, 3, write_files(tmp_path / "in", files), out)
    assert read_output_lines(out) == ["steady,12", "local0,10", "local1,10"]


def test_any_match_accepts_python_udf_predicate(spark):
    user_functions.register_predicate(
        spark, "is_long", lambda text: text and len(text) > 2
    )
    df = make_df(
        spark, {"key": "int", "text": "string"}, [(1, "a"), (1, "abc"), (None, None)]
    )
    matched = relational.any_match(df, ["key"], F.call_udf("is_long", F.col("text")))
    assert_rows(matched, [(1, True), (None, False)])


def test_flat_map_emits_no_rows_for_null_or_empty_input(spark):
    df = make_df(
        spark, {"key": "int", "text": "string"}, [(1, "ab"), (2, ""), (3, None)]
    )
    letters = user_functions.flat_map(df, "text", enumerate, "place int, letter string")
    assert_rows(letters, [(1, 0, "a"), (1, 1, "b")])


def test_union_deduplicates_inputs_and_any_match_flags_groups(spark, tmp_path, out):
    first_path = write_files(
        tmp_path / "first", {"a.txt": ["1,A", "1,A", "02,NA", "3,B", "9,A"]}
    )
    second_path = write_files(
        tmp_path / "second", {"b.txt": ["2,", "1,C", "x,C", "3,B"]}
    )
    union_path = str(tmp_path / "united")
    schema = "n:int,code"
    jobs.union_distinct(
        spark, first_path, second_path, union_path, schema, first_filter="n < 9"
    )
    assert sorted(read_output_lines(union_path)) == [
        "1,A",
        "1,C",
        "2,NA",
        "3,B",
        "NA,C",
    ]
    jobs.any_match(spark, union_path, out, "code IN ('A', 'B')", ["n"], schema)
    assert sorted(read_output_lines(out)) == [
        "1\t2\ttrue",
        "2\t1\tfalse",
        "3\t1\ttrue",
        "NA\t1\tfalse",
    ]
