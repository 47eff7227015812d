from __future__ import annotations

import datetime
import itertools
import re
from fractions import Fraction

from pyspark.sql import functions as F

from layover.functions import dates, numeric, parsing, strings
from layover.operators import columns
from tests.builders import make_df
from tests.comparison import assert_rows


def evaluate(spark, column_fn, texts):
    df = make_df(spark, {"text": "string"}, [(text,) for text in texts])
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def strict_int(text):
    is_int32 = re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_int32 else None


def test_integer_parsers_match_reference_implementation(spark):
    alphabet = [
        "",
        "0",
        "7",
        "+",
        "-",
        ".",
        " ",
        "\t",
        "\0",
        '"',
        "\\",
        "#",
        "e",
        "L",
        "٣",
        "𝟗",
    ]
    texts = {"".join(chars) for chars in itertools.product(alphabet, repeat=3)}
    texts |= {
        "NA",
        "0" * 30 + "5",
        *(str(n) for n in (2**31 - 1, 2**31, -(2**31), -(2**31) - 1)),
    }
    expected = {text: strict_int(text) for text in texts}

    def parse_as_csv_field(text):
        line = F.concat_ws(",", text, text, F.lit("1"))
        return parsing.parse_integer_fields(
            line, {"name": "string", "number": "int", "last": "int"}
        )

    assert evaluate(spark, parsing.to_int, texts) == expected
    parsed = evaluate(spark, parse_as_csv_field, texts)
    assert {text: row.number for text, row in parsed.items()} == expected
    assert {row.last for row in parsed.values()} == {1}


def test_counts_to_shares_rounds_half_to_even(spark):
    totals = [1, 3, 32, 160, 20_000, 10**13]
    pairs = [
        (count, total) for total in totals for count in (*range(min(total, 170)), total)
    ]
    counts = make_df(spark, {"late": "bigint", "all": "bigint"}, [*pairs, (0, 0)])
    expected = [
        (total, float(round(Fraction(count, total), 4))) for count, total in pairs
    ]
    assert_rows(
        columns.counts_to_shares(counts, ["late"], "all"), [*expected, (0, None)]
    )


def test_make_valid_date_returns_null_for_invalid_or_out_of_range_dates(spark):
    def expected_date(year, month, day):
        try:
            return datetime.date(year, month, day) if 1900 <= year <= 2099 else None
        except (TypeError, ValueError):
            return None

    years = [None, 1899, 1900, 2000, 2099, 2100]
    days = [-1, 0, 1, 28, 29, 30, 31, 32]
    date_parts = list(itertools.product(years, range(14), days))
    df = make_df(spark, dict.fromkeys("ymd", "int"), date_parts)
    result = df.withColumn("date", dates.make_valid_date(*map(F.col, "ymd")))
    assert_rows(result, [(*ymd, expected_date(*ymd)) for ymd in date_parts])


def test_clock_text_pads_without_truncating(spark):
    padded = evaluate(spark, dates.clock_text, ["5", "2400", "12345", None])
    assert padded == {"5": "0005", "2400": "2400", "12345": "12345", None: None}


def test_tokenizers_differ_on_empty_tokens_and_vertical_tabs(spark):
    lines = ["", " \t", " a b ", "a\x0bb\xa0c"]
    words, tokens = (
        evaluate(spark, tokenize, lines)
        for tokenize in (strings.words, strings.whitespace_tokens)
    )
    assert [words[line] for line in lines] == [[], [], ["a", "b"], ["a\x0bb\xa0c"]]
    assert [tokens[line] for line in lines] == [
        [""],
        [],
        ["", "a", "b"],
        ["a", "b\xa0c"],
    ]


def test_code_point_sum_handles_non_bmp_characters(spark):
    texts = ["", "AB", "É😀"]
    assert evaluate(spark, strings.code_point_sum, texts) == {
        t: sum(map(ord, t)) for t in texts
    }


def test_lenient_casts_fall_back_to_column_defaults(spark):
    df = make_df(
        spark,
        {"n": "string", "flag": "string"},
        [("+4", "1"), ("4.0", "2"), (None, "NA")],
    )
    result = columns.cast_with_defaults(df, {"n": -1, "flag": True})
    assert_rows(result, [(4, True), (-1, False), (-1, True)])


def test_string_normalization_rules_apply_in_order(spark):
    df = make_df(
        spark, dict.fromkeys("abc", "string"), [('" X, y"\t', "x/y/Zed", "x/y/Zed")]
    )
    rules = {
        "a": ["drop_quotes", "drop_commas", "trim", "upper"],
        "b": ["base_name", "first_character", "lower"],
        "c": ["first_character", "base_name"],
    }
    assert_rows(columns.normalize_strings(df, rules), [("X Y", "z", "x")])


def test_unrolled_and_generic_vector_operations_agree(spark):
    length = numeric.MAX_UNROLL_LENGTH
    df = make_df(
        spark, dict.fromkeys("ab", "array<double>"), [([1.0] * length, [3.0] * length)]
    )
    a, b = F.col("a"), F.col("b")
    exprs = [
        f(a, b, n)
        for f in (numeric.dot, numeric.squared_distance)
        for n in (length, None)
    ]
    assert_rows(
        df.select(*exprs), [(3.0 * length, 3.0 * length, 4.0 * length, 4.0 * length)]
    )
