"""Tests for the column expressions. The malformed input lines are synthetic."""

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from kentro.functions import vectors
from kentro.functions.draws import uniform_draw
from kentro.functions.formatting import format_assignment, format_vector
from kentro.functions.parsing import json_number, words
from kentro.sources.vector_files import with_features
from tests import brute_force as brute


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_arithmetic_zero_pads_shorter_vector(spark):
    df = spark.createDataFrame(
        [([1.0, 3.0, 4.0], [1.0])], "a array<double>, b array<double>"
    )
    result_df = df.select(
        vectors.add("a", "b"),
        vectors.subtract("b", "a"),
        vectors.scale("a", 2.0),
        vectors.distance("a", "b"),
    )
    assert tuple(result_df.first()) == ([2, 3, 4], [0, -3, -4], [2, 6, 8], 5)


def test_only_non_empty_finite_vectors_are_valid(spark):
    invalid = [
        None,
        [],
        [None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [0.0, -math.inf],
    ]
    valid = [[0.0], [-1e308, 1e308]]
    actual = evaluate(spark, "array<double>", invalid + valid, vectors.is_valid("x"))
    assert actual == [False] * len(invalid) + [True] * len(valid)


def test_uniform_draw_is_determined_by_seed_stage_and_id(spark):
    ids = [7, -3, 2**62]
    assert evaluate(spark, "bigint", ids, uniform_draw("x", 1))[0] == 0.5883089260089769
    assert evaluate(spark, "bigint", ids, uniform_draw("x", 2)) == [
        brute.random_draw(2, i) for i in ids
    ]
    assert evaluate(spark, "bigint", [7], uniform_draw("x", 1, seed=1)) != [
        brute.random_draw(1, 7)
    ]


def test_parses_lines_to_vectors_or_null_if_malformed(spark):
    malformed = [
        None,
        "",
        ",",
        "1,,2",
        "x,y",
        "NaN,1",
        "1e999",
        "1d",
        "0x1p3",
        "1,2, ",
        "1,2\n",
    ]
    expected = {
        "1,2": [1.0, 2.0],
        "1.5 ,\t-2e3": [1.5, -2000.0],
        "+5.,.5,,": [5.0, 0.5],
        ",".join(["1"] * 50_000): [1.0] * 50_000,
        **dict.fromkeys(malformed),
    }
    lines_df = spark.createDataFrame([(line,) for line in expected], "line string")
    assert dict(with_features(lines_df).collect()) == expected


def test_formats_doubles_with_shortest_representation(spark):
    values = [
        1.0,
        -0.25,
        0.0,
        -0.0,
        0.001,
        9999999.0,
        1e7,
        2**-10,
        2e23,
        2.82879384806159e17,
    ]
    assert evaluate(spark, "array<double>", [values], format_vector(F.col("x"))) == [
        "[1.0, -0.25, 0.0, -0.0, 0.001, 9999999.0, 1.0E7, 9.765625E-4, 2.0E23, 2.82879384806159E17]"
    ]


def test_finite_doubles_round_trip_through_shortest_representation(spark):
    rng = random.Random(1)
    numbers = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    numbers += [rng.random() * 10 ** rng.randint(-5, 24) for _ in range(3000)]
    numbers += [
        sign * 2.0**exponent for exponent in range(-1074, 1024) for sign in (1, -1)
    ]
    numbers += [n * 5e-324 for n in range(300)] + [8.117865000486634e18]
    numbers = [number for number in numbers if math.isfinite(number)]
    formatted = evaluate(spark, "double", numbers, format_vector(F.array("x")))
    assert [float(text[1:-1]) for text in formatted] == numbers
    assert formatted == [brute.vector_text([number]) for number in numbers]


@pytest.mark.parametrize(
    "vector_first, text", [(False, "(3,[1.0, 2.0])"), (True, "([1.0, 2.0],3)")]
)
def test_formats_assignment_lines(spark, vector_first, text):
    line_col = format_assignment(F.lit(3), F.col("x"), vector_first)
    assert evaluate(spark, "array<double>", [[1.0, 2.0]], line_col) == [text]


def test_json_number_parses_only_unquoted_top_level_numbers(spark):
    invalid = [
        None,
        '{"k": "5"}',
        '{"a": {"k": 1}}',
        '[{"k": 1}]',
        '{"k": 1',
        '{"k": 1} x',
    ]
    invalid += [
        '{"k":1},"x":2',
        '{"k":1},"end":true} junk',
        '{"k":1},{"k_end":"0"}]',
        '{"k":1},{}',
    ]
    actual = evaluate(
        spark, "string", ['{"k": -1.5e2}', *invalid], json_number(F.col("x"), "k")
    )
    assert actual == [-150.0] + [None] * len(invalid)


def test_accented_letters_are_word_delimiters(spark):
    actual = evaluate(spark, "string", ["Été à Köln, x_1", "TO  be", "?"], words("x"))
    assert actual == [["t", "k", "ln", "x_1"], ["to", "be"], []]
