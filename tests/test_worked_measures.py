"""Tests of risk measures against hand-calculated values for a 1,000 USD long position in one currency pair."""

import math
from decimal import Decimal

import pytest

from tailgauge.jobs import JOBS
from tailgauge.storage.warehouse import open_tables
from tests.building import (
    add_rows,
    make_timestamp,
    make_bar,
    day,
    make_rate_document,
    make_position_line,
)
from tests.comparing import assert_rows

PAIR = "USDJPY"


@pytest.fixture
def run_job(spark, tmp_path):
    def run(
        name,
        closes,
        position_days=(),
        documents=(),
        lines=(),
        desk_limits=(),
        **options
    ):
        initial_document = make_rate_document(
            PAIR,
            [make_bar(offset, close) for offset, close in enumerate(closes)],
            make_timestamp(0),
        )
        position_lines = [
            *(make_position_line(offset, PAIR) for offset in position_days),
            *lines,
        ]
        data_dir = add_rows(
            tmp_path,
            rate_documents=[initial_document, *documents],
            position_lines=position_lines,
            desk_limits=desk_limits,
        )
        return JOBS[name](spark, data_dir, **options).drop("currency_pair", "desk")

    return run


def test_var_as_first_reported_uses_point_in_time_close(run_job):
    correction = make_rate_document(PAIR, [make_bar(1, 103)], make_timestamp(2))
    assert_rows(
        run_job("var_as_first_reported", [100, 101], [1], [correction]),
        [(day(1), 1000, 101, 10, 30)],
    )


def test_stressed_var_window_includes_both_price_drops(run_job):
    # The 5th percentile of 30 scenarios is interpolated 45% of the way from the second worst to the third worst.
    assert_rows(
        run_job("stressed_var", [100, 90, *[81] * 30], [31]), [(55, day(1), day(30), 0)]
    )


def test_best_hedge_fully_offsets_single_position(run_job):
    assert_rows(run_job("best_hedge_pair", [100, 101] * 16, [31]), [(-1000, 1)])


def test_ten_day_var_differs_from_scaled_one_day_var(run_job):
    # The worst of the ten daily returns is -10% and the second worst is 0, giving a one-day VaR of 55.
    assert_rows(
        run_job("ten_day_var", [100, *[90] * 9, 96], [10]),
        [(day(10), 40, 55 * math.sqrt(10))],
    )


def test_expected_shortfall_averages_worst_two_of_21_scenarios(run_job):
    assert_rows(
        run_job("expected_shortfall", [100, 90, *[85.5] * 20], [21]),
        [(day(21), 50, 2, -0.075, 75)],
    )


def test_var_coverage_flags_two_breaches_in_two_days(run_job):
    assert_rows(
        run_job("var_coverage_test", [100, 99, 95, 85], [1, 2]),
        [(2, 2, 1, 4 * math.log(20), "too_many", 2)],
    )


def test_var_change_is_attributed_to_size_and_tail_effects(run_job):
    # The tail loss rises from 10% to 10.95%, interpolated 5% of the way from an 11% loss to a 10% loss.
    effects = run_job(
        "var_change_attribution",
        [100, 90, 80.1],
        [1],
        lines=[make_position_line(2, PAIR, 3000.0)],
    )
    assert_rows(effects, [(day(2), day(1), 200, 28.5, 0)])


def test_filtered_historical_var_rescales_scenarios_to_current_volatility(run_job):
    # The 10% drop occurred at 5% volatility, so it is rescaled to twice the current volatility.
    current_volatility = math.sqrt(0.94 * 0.05**2 + 0.06 * 0.1**2)
    assert_rows(
        run_job("filtered_historical_var", [100, 105, 94.5], [2]),
        [(day(2), 92.5, 2000 * current_volatility)],
    )


def test_limit_breach_period_spans_date_gaps_and_limit_changes(
    spark, run_job, warehouse
):
    amounts = [(2, 80), (2, 50), (3, 25), (5, 100)]
    limits = [
        {"desk": "Spot", "valid_from": day(offset), "var_limit_usd": amount}
        for offset, amount in amounts
    ]
    falling_closes = [100 * 0.9**offset for offset in range(6)]
    usage = run_job(
        "var_limit_usage",
        falling_closes,
        [1, 2, 4, 5],
        desk_limits=limits,
        warehouse=warehouse,
    )
    breach_period = (day(2), day(4), 2)
    no_breach = (None, None, None)
    expected = [
        (None, "no_limit", *no_breach),
        (2, "above", *breach_period),
        (4, "above", *breach_period),
        (1, "within", *no_breach),
    ]
    assert_rows(
        usage.drop("date", "var_95_usd", "valid_from", "var_limit_usd"), expected
    )
    assert_rows(
        open_tables(spark, warehouse).table("limit_spells").read(),
        [("Spot", *breach_period, 4)],
    )


def test_weekly_bars_start_on_sunday_and_span_year_boundary(run_job):
    weekly_bars = (
        run_job("rate_bars_resample", [None, 102, 104, 100, 90])
        .where("period = 'week'")
        .drop("period")
    )
    prices = map(Decimal, (102, 100, 104, 100))
    assert_rows(
        weekly_bars,
        [(day(-3), 4, *prices, 4, 4, 102), (day(4), 1, 90, 90, 90, 90, 1, 1, 90)],
    )
