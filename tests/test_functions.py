"""Check column expressions against Python reference implementations."""

import math
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from tailgauge.functions.calendar import (
    parse_iso_date,
    trading_day_from_number,
    trading_day_number,
)
from tailgauge.functions.numbers import as_price
from tailgauge.functions.quantiles import percentile_of_sorted
from tests.building import INFINITY, NAN, make_df
from tests.comparing import assert_rows


def test_as_price_rounds_from_shortest_repr_at_any_magnitude(spark):
    def round_price(value: float | None) -> Decimal | None:
        if value is None or not math.isfinite(value) or abs(value) >= 1e12:
            return None
        return Decimal(repr(value)).quantize(Decimal("0.000001"), ROUND_HALF_UP)

    rng = random.Random(6)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-6, 13), rng.randint(0, 9))
        for _ in range(20_000)
    ]
    values += [None, NAN, INFINITY, -0.0, 5e-7, 1e308, 999_999_999.999_999, 1e9, 5e-324]
    prices_df = make_df(spark, enumerate(values), "place int, value double").select(
        "place", as_price(F.col("value"))
    )
    assert_rows(prices_df, enumerate(map(round_price, values)))


def test_parse_iso_date_accepts_only_valid_yyyy_mm_dd(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2025-02-29",
        "2025-1-05",
        "2025-01-05 ",
        "2025-01-05\n",
        "+025-01-05",
        "0000-01-01",
        "２０２５-01-05",
        "",
    ]
    input_df = make_df(spark, [(text,) for text in [*valid, *invalid]], "text string")
    assert_rows(
        input_df.withColumn("date", parse_iso_date(F.col("text"))),
        (valid | dict.fromkeys(invalid)).items(),
    )


def test_trading_day_numbers_are_consecutive_across_unix_epoch(spark):
    days = [date(1969, 12, 1) + timedelta(days=day_offset) for day_offset in range(70)]
    trading_days = [day for day in days if day.weekday() != 5]
    next_trading_day = trading_day_from_number(trading_day_number("day") + 1)
    actual_df = make_df(
        spark, [(day,) for day in trading_days[:-1]], "day date"
    ).select("day", next_trading_day)
    assert_rows(actual_df, zip(trading_days[:-1], trading_days[1:], strict=True))


def test_percentiles_interpolate_linearly_for_every_length(spark):
    values = np.sort(np.random.default_rng(3).normal(size=41).round(1))
    arrays_df = make_df(
        spark, [(values[:n].tolist(),) for n in range(42)], "values array<double>"
    )
    for probability in map(Decimal, ("0", "0.05", "0.975", "1")):
        expected = [
            (n, np.quantile(values[:n], float(probability)) if n else None)
            for n in range(42)
        ]
        assert_rows(
            arrays_df.select(
                F.size("values"), percentile_of_sorted("values", probability)
            ),
            expected,
        )
