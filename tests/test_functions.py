"""Tests for column expressions, compared with plain Python results."""

import csv
import io
import itertools
import random
import statistics
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, create_df, collect_tuples
from wardlens import schema
from wardlens.functions.arithmetic import decimal_ratio, percent
from wardlens.functions.columns import (
    bucketize,
    desc_sort_keys,
    full_name,
    asc_sort_keys,
)
from wardlens.functions.csv_text import field_at, parse_value, split_record
from wardlens.functions.dates import (
    age_years,
    calendar_months_between,
    explode_date_range,
)
from wardlens.functions.draws import RandomColumnGenerator
from wardlens.functions.money import round_to_whole_units


def evaluate(spark, columns, rows, expression):
    return [
        value
        for (value,) in collect_tuples(
            create_df(spark, columns, rows).select(expression)
        )
    ]


def test_percent_rounds_half_away_from_zero(spark):
    rows = [
        (317, 2000),
        (483, 2000),
        (-317, 2000),
        (317, -2000),
        (1, 0),
        (None, 5),
        (0, 7),
    ]
    assert evaluate(spark, "n long, d long", rows, percent("n", "d")) == [
        15.9,
        24.2,
        -15.9,
        -15.9,
        None,
        None,
        0.0,
    ]


def test_decimal_ratio_avoids_double_rounding(spark):
    rng = random.Random(1)
    rows = [
        (Decimal(rng.randint(-(10**17), 10**17)).scaleb(-2), rng.randint(1, 400))
        for _ in range(2000)
    ]
    rows += [(Decimal("100.00"), 20_001), (Decimal("201.00"), 200)]
    expected = [
        (amount / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount, count in rows
    ]
    assert (
        evaluate(spark, "n decimal(22,2), d long", rows, decimal_ratio("n", "d", 2))
        == expected
    )


def test_round_to_whole_units(spark):
    assert evaluate(
        spark,
        "x decimal(12,2)",
        [("2.50",), ("-2.50",), ("2.49",)],
        round_to_whole_units("x"),
    ) == [3, -3, 2]


@pytest.mark.parametrize(
    ("birth", "as_of", "age"),
    [
        ("2006-12-31", date(2024, 12, 31), 18),
        ("2007-01-01", date(2024, 12, 31), 17),
        ("2000-02-29", date(2023, 2, 28), 22),
        ("2000-02-29", date(2023, 3, 1), 23),
        (None, date(2023, 3, 1), None),
    ],
)
def test_age_years_counts_completed_years(spark, birth, as_of, age):
    assert evaluate(spark, "born date", [(birth,)], age_years("born", as_of)) == [age]


def test_calendar_months_between_counts_month_boundaries(spark):
    rows = [("2023-12-31", "2024-01-01"), ("2024-01-01", "2024-01-31")]
    assert evaluate(
        spark, "a date, b date", rows, calendar_months_between("a", "b")
    ) == [1, 0]


def test_explode_date_range_rejects_end_before_start(spark):
    with pytest.raises(ValueError):
        explode_date_range(date(2024, 1, 2), date(2024, 1, 1))


def test_bucketize_upper_bounds_are_exclusive(spark):
    assert evaluate(
        spark, "x int", [(-1,), (10,), (20,), (None,)], bucketize("x", [10, 20], "abc")
    ) == ["a", "b", "c", None]
    with pytest.raises(ValueError):
        bucketize("x", [10, 20], "ab")


def test_full_name_propagates_null(spark):
    assert evaluate(
        spark, "a string, b string", [("A", ""), ("A", None)], full_name("a", "b")
    ) == ["A ", None]


def test_sort_keys_put_nulls_last(spark):
    df = create_df(spark, "x int", [(1,), (None,), (2,)])
    assert collect_tuples(df.orderBy(*asc_sort_keys("x"))) == [(1,), (2,), (None,)]
    assert collect_tuples(df.orderBy(*desc_sort_keys("x"))) == [(2,), (1,), (None,)]


def test_split_record_matches_reference_parser_on_all_short_inputs(spark):
    """A record is well formed if and only if it is a comma-separated list of quoted or unquoted fields."""
    max_length = 6
    texts = [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product('a,"', repeat=length)
    ]
    encoded_to_value = {'"' + text.replace('"', '""') + '"': text for text in texts}
    encoded_to_value |= {"a" * length: "a" * length for length in range(max_length + 1)}

    def reference_split(line):
        if line in encoded_to_value:
            return [encoded_to_value[line] or None]
        for pos in range(len(line)):
            if (
                line[pos] == ","
                and line[:pos] in encoded_to_value
                and (rest := reference_split(line[pos + 1 :]))
            ):
                return [encoded_to_value[line[:pos]] or None, *rest]
        return None

    fields = split_record("line")
    unquoted = F.transform(fields, lambda _, index: field_at(fields, index))
    assert evaluate(
        spark, "line string", [(text,) for text in texts], unquoted
    ) == list(map(reference_split, texts))


def test_split_record_preserves_very_long_fields(spark):
    values = ['say "ah", \\ then\nrest ' * 50_000, " padded ", '"' * 100_000]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    parsed_fields = F.array(
        *(field_at(split_record("line"), index) for index in range(3))
    )
    assert evaluate(spark, "line string", [(buffer.getvalue(),)], parsed_fields) == [
        values
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            schema.ID,
            {"-0": 0, "007": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "+1", " 1", "1\n", "1.0", "١", "-"],
        ),
        (schema.INT, {"2147483647": 2**31 - 1}, ["2147483648", "1e3"]),
        (
            schema.DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-1-2", "2024-01-02 x"],
        ),
        (
            schema.DATE,
            {"0001-01-01": date.min, "9999-12-31": date.max},
            ["0000-01-01", "10000-01-01"],
        ),
        (
            schema.FLAG,
            {"True": True, "FALSE": False},
            ["t", "1", "yes", "true ", "falſe"],
        ),
        (
            schema.MONEY,
            {"12.5": Decimal("12.50"), "-3": -3},
            ["1.234", ".5", "5.", "1,204.50", "NaN"],
        ),
        (
            schema.MONEY,
            {"9999999999.99": Decimal("9999999999.99")},
            ["10000000000.00", "00000000001"],
        ),
    ],
)
def test_parse_value_requires_strict_format(spark, data_type, readable, unreadable):
    values = evaluate(
        spark,
        "x string",
        [(text,) for text in [*readable, *unreadable]],
        parse_value("x", data_type),
    )
    assert values == [*readable.values(), *[None] * len(unreadable)]


def test_random_columns_follow_expected_distributions(spark):
    generator = RandomColumnGenerator(1, "id")
    samples_df = spark.range(40_000).select(
        generator.uniform("u", 2, 4),
        generator.gaussian("g", 10, 3),
        generator.randint("i", 1, 3),
        generator.weighted_choice("w", {"x": 1, "never": 0, "y": 3}),
        generator.random_date("d", date(2024, 2, 28), date(2024, 3, 1)),
    )
    uniform, normal, ints, weighted, dates = zip(*collect_tuples(samples_df))
    assert 2 < min(uniform) < 2.01 and 3.99 < max(uniform) < 4
    assert (statistics.fmean(normal), statistics.stdev(normal)) == pytest.approx(
        (10, 3), abs=0.06
    )
    assert abs(statistics.correlation(uniform, normal)) < 0.02
    assert [ints.count(value) / len(ints) for value in (1, 2, 3)] == pytest.approx(
        [1 / 3] * 3, abs=0.01
    )
    assert (
        weighted.count("y") / len(weighted) == pytest.approx(0.75, abs=0.01)
        and "never" not in weighted
    )
    assert set(dates) == {date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)}


def test_random_columns_depend_on_seed_not_partitioning(spark):
    def generate_samples(seed, num_partitions):
        return collect_multiset(
            spark.range(500, numPartitions=num_partitions).select(
                "id", RandomColumnGenerator(seed, "id").uniform("u")
            )
        )

    assert generate_samples(1, 1) == generate_samples(1, 7) != generate_samples(2, 7)
