"""Tests for column expressions against plain Python reference results."""

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tallyrun import schemas
from tallyrun.functions import money, times
from tallyrun.functions.labels import split_label
from tallyrun.functions.numbers import divide_rounded
from tallyrun.sales.rows import with_features
from tallyrun.uploads.lines import parse_lines

PRICING_SCHEMA = "price double, quantity int, discount double"


def test_revenue_is_exact_across_full_input_range(spark):
    rng = random.Random(1)
    cases = [("49.99", 1, "0.5"), ("8.05", -10, "0.45")]
    cases += [("0.0125", 1, "0.6"), ("1.5", 7, "0.12345")]
    cases += [("9999999999.99", 2**31 - 1, "-9.999"), ("9999999999.99", -(2**31), "1")]
    for _ in range(3000):
        cents = rng.randint(-1, 1) * rng.randrange(10 ** rng.randint(1, 12))
        quantity = rng.randrange(2 ** rng.randint(1, 31))
        cases.append(
            (Decimal(cents) / 100, quantity, Decimal(rng.randint(-9999, 9999)) / 1000)
        )
    with localcontext(prec=60):
        expected = [
            (Decimal(price) * quantity * (1 - Decimal(discount)) * 100).quantize(
                1, ROUND_HALF_UP
            )
            for price, quantity, discount in cases
        ]
    df = spark.createDataFrame(
        [(float(p), q, float(d)) for p, q, d in cases], PRICING_SCHEMA
    )
    assert [
        cents for (cents,) in df.select(money.revenue_cents()).collect()
    ] == expected

    features_df = with_features(df)
    assert [row.revenue for row in features_df.collect()] == [
        int(cents) / 100 for cents in expected
    ]
    assert features_df.agg(money.sum_cents()).first()[0] == sum(map(int, expected))
    sorted_rows = (
        features_df.orderBy(*money.CENT_PARTS).select(money.revenue_cents()).collect()
    )
    assert [cents for (cents,) in sorted_rows] == sorted(expected)


def test_float_revenue_rounds_decimal_repr_of_product(spark):
    rng = random.Random(2)
    cases = [
        (
            rng.randrange(10 ** rng.randint(1, 12)) / 100,
            rng.randint(-20, 20),
            n % 20 / 20,
        )
        for n in range(5000)
    ]
    expected = [
        (Decimal(repr(price * quantity * (1 - discount))) * 100).quantize(
            1, ROUND_HALF_UP
        )
        for price, quantity, discount in cases
    ]
    result_df = spark.createDataFrame(cases, PRICING_SCHEMA).select(
        money.float_revenue_cents()
    )
    assert [cents for (cents,) in result_df.collect()] == expected


def test_float_and_exact_revenue_differ_at_half_cent(spark):
    df = spark.createDataFrame([(1.15, 1, 0.3)], PRICING_SCHEMA)
    assert df.select(money.revenue_cents(), money.float_revenue_cents()).first() == (
        81,
        80,
    )


def test_price_bucket_lower_bounds_are_inclusive(spark):
    prices_df = spark.createDataFrame(
        [(49.99,), (50.0,), (299.99,), (300.0,)], "price double"
    )
    buckets = prices_df.select(money.price_bucket()).collect()
    assert [bucket for (bucket,) in buckets] == ["low", "mid", "mid", "high"]


def test_division_rounds_half_away_from_zero(spark):
    values = [-1500, -1499, -500, -499, 0, 499, 500, 1500]
    result_df = spark.range(1).select(
        *(divide_rounded(F.lit(value), 1000) for value in values)
    )
    assert result_df.first() == (-2, -1, -1, 0, 0, 0, 1, 2)


@pytest.mark.parametrize(
    ("label", "parts"),
    [
        ("3M_1dn_cache_prefilter", ("3M", "1dn", "cache_prefilter")),
        ("__", ("", "", "")),
        ("3M_1dn", (None, None, None)),
        ("", (None, None, None)),
    ],
)
def test_labels_split_on_first_two_underscores(spark, label, parts):
    assert spark.range(1).select(*split_label(F.lit(label)).values()).first() == parts


def test_time_arithmetic_ignores_daylight_saving_and_works_before_1970(spark):
    in_dst_gap = datetime(2025, 3, 9, 2, 30, 0, 1)
    pre_epoch = datetime(1969, 12, 31, 23, 59)
    df = spark.createDataFrame(
        [(in_dst_gap - timedelta(hours=1), in_dst_gap, pre_epoch)],
        "before timestamp_ntz, skipped timestamp_ntz, early timestamp_ntz",
    )
    result_df = df.select(
        times.micros_between(F.col("before"), F.col("skipped")),
        times.period_start(F.col("skipped"), 3600),
        times.period_start(F.col("early"), 3600),
    )
    assert result_df.first() == (
        3600 * 10**6,
        datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23),
    )


def test_csv_lines_are_parsed_strictly(spark):
    # The malformed lines are synthetic test data.
    null_fields = (None,) * 8
    expected = {
        '1,"2",-3,4.50,0,"a,""b""", NA ,': (
            "ok",
            1,
            2,
            -3,
            4.5,
            0.0,
            'a,"b"',
            " NA ",
            None,
        ),
        ',"",,,,,,': ("ok", *null_fields),
        "1,2,3,4,5,a,b": ("bad_fields", *null_fields),
        '1,2,3,4,5,a"b,c,d': ("bad_fields", *null_fields),
        '1,2,3,4,5,a,b,"c': ("bad_fields", *null_fields),
        "1,2,2147483648,4,5,a,b,c": ("bad_number", *null_fields),
        "1,2,3, 4,5,a,b,c": ("bad_number", *null_fields),
        "1,2,3,4e1,5,a,b,c": ("bad_number", *null_fields),
    }
    lines = [
        (1, line_no, text)
        for line_no, text in enumerate(["header", "", *expected], start=1)
    ]
    parsed_df = parse_lines(
        spark.createDataFrame(lines, schemas.TABLES["upload_lines"])
    )
    assert {row.line_text: row[3:] for row in parsed_df.collect()} == expected
