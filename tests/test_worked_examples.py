"""Small test cases with hand-calculated expected results."""

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest

from tailgauge import schemas
from tailgauge.market.conversion import find_usd_routes
from tailgauge.market.lookback import list_scenarios, with_tail_percentiles
from tailgauge.market.rates import flatten_bars
from tailgauge.market.returns import compute_returns
from tailgauge.market.volatility import with_ewma_volatility
from tailgauge.plans.monitor import risk_monitor_refresh
from tailgauge.plans.refresh import var_fact
from tailgauge.risk import reports
from tailgauge.risk.controls import check_size_bands
from tailgauge.risk.diversification import (
    compute_component_var,
    compute_incremental_var,
)
from tailgauge.risk.traffic_light import assign_zones, compute_desk_outcomes
from tailgauge.sources.desk_feeds import find_feed_gaps, position_restatements
from tailgauge.sources.downloads import plan_backfill, rate_pull_plan, get_run_date
from tailgauge.sources.instruments import instrument_check
from tailgauge.sources.tables import read_table
from tailgauge.streaming.jump_alerts import stream_rate_jump_alerts
from tailgauge.streaming.rate_match import stream_position_rate_match
from tests.building import (
    NAN,
    add_rows,
    make_timestamp,
    make_bar,
    make_closes_df,
    day,
    make_rate_document,
    make_df,
    make_position_line,
    make_returns_df,
)
from tests.comparing import assert_rows


@pytest.fixture
def three_days(tmp_path) -> str:
    bars = [make_bar(1, 1.00), make_bar(2, 1.10), make_bar(3, 0.99)]
    lines = [
        make_position_line(1, "EURUSD"),
        make_position_line(2, "EURUSD", direction="SHORT"),
        make_position_line(3, "EURUSD"),
    ]
    return add_rows(
        tmp_path,
        rate_documents=[make_rate_document("EURUSD", bars, make_timestamp(4))],
        position_lines=lines,
    )


def test_var_fact_for_three_days(spark, three_days):
    assert_rows(
        var_fact(spark, three_days).drop("currency_pair", "desk", "position_size"),
        [
            (day(1), "LONG", None, None, None, None, None, Decimal("1.00")),
            (day(2), "SHORT", 0.10, 0.10, 100, 110, None, Decimal("1.10")),
            (day(3), "LONG", -0.09, 0.09, 90, 89.1, 0.02**0.5, Decimal("0.99")),
        ],
    )


def test_risk_monitor_summary_for_three_days(spark, three_days):
    assert_rows(
        risk_monitor_refresh(spark, three_days),
        [(day(3), 89.1, 9.9, "↓ -19.0%", "down")],
    )


@pytest.mark.parametrize(("last_held", "loss"), [(19, 10), (3, 10), (-1, None)])
def test_finds_latest_matched_date_despite_later_unmatched_rows(
    spark, tmp_path, last_held, loss
):
    unpriced_lines = [make_position_line(offset, "NOQUOT") for offset in range(20)]
    data_dir = add_rows(
        tmp_path,
        rate_documents=[
            make_rate_document(
                "USDJPY",
                [make_bar(offset, 100.0) for offset in range(-5, 20)],
                make_timestamp(20),
            )
        ],
        position_lines=[
            make_position_line(last_held - 1, "USDJPY", 5.0),
            make_position_line(last_held, "USDJPY"),
            *unpriced_lines,
        ],
    )
    assert_rows(reports.stress_loss(spark, data_dir), [(loss,)])


def test_flatten_bars_casts_values_without_dropping_rows(spark, tmp_path):
    bars = [
        make_bar(0, 1.0000005, v=7.9),
        make_bar(0, -1.0000005, t=-1, n=2**31, v=-7.9),
        make_bar(0, 1e12, t=2**62, v=2.0**63),
        make_bar(0, NAN, t=None, v=NAN),
        None,
    ]
    data_dir = add_rows(
        tmp_path,
        rate_documents=[
            make_rate_document("eurUSD :D", bars, make_timestamp(0)),
            make_rate_document("GBPUSD", [], make_timestamp(0)),
        ],
    )
    flattened_df = flatten_bars(read_table(spark, data_dir, "rate_documents"))
    assert_rows(
        flattened_df.select(
            "date", "currency_pair", "close", "number_of_transactions", "trading_volume"
        ),
        [
            (day(0), "eurUSD ", Decimal("1.000001"), 1, 7),
            (date(1969, 12, 31), "eurUSD ", Decimal("-1.000001"), None, -7),
            (None, "eurUSD ", None, 1, None),
            (None, "eurUSD ", None, 1, None),
            (None, "eurUSD ", None, None, None),
        ],
    )


def test_null_close_is_dropped_and_next_return_is_null(spark):
    closes = make_closes_df(
        spark, EURUSD={0: "1", 1: None, 2: "2", 50: "0", 51: "1", 52: "1.25"}
    )
    assert_rows(
        compute_returns(closes).select("date", "daily_return"),
        [(day(0), None), (day(2), None), (day(50), -1), (day(52), 0.25)],
    )


def test_lookback_applies_row_count_and_date_range_limits(spark):
    series = {
        "DENSE": dict.fromkeys(range(-39, 1), 0.01),
        "SPARSE": {-36: 0.5, -35: 0.2, 0: 0.1},
    }
    returns = make_returns_df(spark, series)
    window_bounds = (
        list_scenarios(returns)
        .groupBy("currency_pair")
        .agg({"scenario_date": "min", "recency": "max"})
    )
    expected = [("DENSE", day(-29), 30), ("SPARSE", day(-35), 2)]
    assert_rows(
        window_bounds.select("currency_pair", "min(scenario_date)", "max(recency)"),
        expected,
    )


def test_null_return_counts_toward_lookback_row_limit(spark):
    returns = make_returns_df(
        spark, {"EURUSD": {-30: -0.9, -29: 0.0, **dict.fromkeys(range(-28, 0)), 0: 0.1}}
    )
    assert_rows(
        with_tail_percentiles(returns).select("percentile_5", "percentile_95"),
        [(0.005, 0.095)],
    )


def test_ewma_volatility_matches_recursive_formula_on_long_series(spark):
    daily_returns = {
        offset: None if offset % 7 == 0 else (offset * 37 % 11 - 5) / 100
        for offset in range(15_000)
    }
    expected, variance = [], None
    for offset, daily_return in daily_returns.items():
        if daily_return is not None:
            variance = (
                daily_return**2
                if variance is None
                else 0.94 * variance + 0.06 * daily_return**2
            )
        expected.append((day(offset), variance and variance**0.5))
    ewma_df = with_ewma_volatility(make_returns_df(spark, {"EURUSD": daily_returns}))
    assert_rows(ewma_df.select("date", "ewma_volatility"), expected)


def test_var_change_display_formatting(spark):
    totals = [100.0, 100.0, 99.99, 0.0, 5.0, None, 1.0, 1e9, 1.0625e9]
    fact = make_df(
        spark,
        [(day(offset), total) for offset, total in enumerate(totals)],
        "date date, var_95_usd double",
    )
    labels = [
        row.var_change_display
        for row in reports.daily_changes(fact).orderBy("date").collect()
    ]
    assert labels == [
        None,
        "→ 0.0%",
        "↓ 0.0%",
        "↓ -100.0%",
        None,
        None,
        None,
        "↑ +99999999900.0%",
        "↑ +6.3%",
    ]


def test_four_of_five_equal_pairs_reach_eighty_percent_concentration(spark):
    fact = make_df(
        spark,
        [(day(0), pair, 0.7) for pair in "EDCBA"],
        "date date, currency_pair string, var_95_usd double",
    )
    assert_rows(reports.compute_concentration(fact), [(day(0), 5, "A", 0.6, 0.2, 4)])


def test_var_by_pair_sorts_descending_with_nulls_last(spark, wild_data):
    amounts = [
        row.var_95_usd for row in reports.var_by_pair(spark, wild_data).collect()
    ]
    non_null_amounts = [amount for amount in amounts if amount is not None]
    assert amounts == sorted(non_null_amounts, reverse=True) + [None] * (
        len(amounts) - len(non_null_amounts)
    )


def test_size_band_bounds_are_inclusive(spark):
    sizes = [1092000.6, 728000.4, 1092000.61, 728000.39]
    rows = [
        (day(offset), "EURUSD", "Spot", "LONG", size, "a", make_timestamp(0))
        for offset, size in enumerate(sizes)
    ]
    instruments = make_df(
        spark, [("EURUSD", 910000.5)], "currency_pair string, base_size double"
    )
    findings = check_size_bands(make_df(spark, rows, schemas.POSITIONS), instruments)
    assert_rows(
        findings.select("date", "finding"),
        [(day(2), "above_band"), (day(3), "below_band")],
    )


def test_finds_usd_routes_through_long_conversion_chain(spark):
    currencies = ["USD", *(letter * 3 for letter in "ABCDEFGHIJKL")]
    closes = make_closes_df(
        spark,
        **{
            base + quote: {0: "2"}
            for quote, base in zip(currencies, currencies[1:], strict=False)
        },
    )
    expected = [(currency, hops, 2**hops) for hops, currency in enumerate(currencies)]
    assert_rows(
        find_usd_routes(closes).select("currency", "hops", "usd_per_unit"), expected
    )


def test_empty_instrument_list_raises(spark, tmp_path):
    for job in (instrument_check, rate_pull_plan):
        with pytest.raises(ValueError, match="no currency pairs"):
            job(spark, add_rows(tmp_path))


def test_run_date_depends_on_time_zone():
    late_evening = datetime(2025, 12, 15, 23, tzinfo=UTC)
    assert get_run_date(late_evening, "Europe/Madrid") == date(2025, 12, 16)
    assert get_run_date(late_evening, "America/New_York") == date(2025, 12, 15)
    with pytest.raises(ValueError, match="offset"):
        get_run_date(late_evening.replace(tzinfo=None), "UTC")


def test_saturday_rate_does_not_split_backfill_gap(spark):
    closes = make_closes_df(spark, EURUSD={0: None, 1: "1", 3: "1", 5: "1", 20: "1"})
    gaps = plan_backfill(
        make_df(spark, [("EURUSD",), ("GBPUSD",)], "currency_pair string"),
        closes,
        until=day(10),
    )
    assert_rows(
        gaps.drop("landing_file"),
        [
            ("EURUSD", day(0), day(0), 1),
            ("EURUSD", day(2), day(4), 2),
            ("EURUSD", day(6), day(9), 4),
            ("GBPUSD", day(0), day(9), 9),
        ],
    )


def test_jump_alert_uses_point_in_time_rates_and_persists_after_correction(
    spark, tmp_path
):
    rate_updates = [
        (0, 1.0, 1),
        (2, 1.15, 2),
        (1, 1.1, 3),
        (2, 1.15, 4),
        (1, 2.0, 5),
        (2, 1.7, 5),
    ]
    documents = [
        make_rate_document("EURUSD", [make_bar(offset, close)], make_timestamp(arrival))
        for offset, close, arrival in rate_updates
    ]
    data_dir = add_rows(tmp_path, rate_documents=documents)
    assert_rows(
        stream_rate_jump_alerts(spark, data_dir).select(
            "date", "ingestion_time", "prev_date", "move"
        ),
        [
            (day(2), make_timestamp(2), day(0), 0.15),
            (day(1), make_timestamp(5), day(0), 1.0),
            (day(2), make_timestamp(5), day(1), -0.15),
        ],
    )


def test_rate_match_window_is_48_hours_inclusive_in_both_directions(spark, tmp_path):
    times = [
        make_timestamp(8, micros=-1),
        make_timestamp(8),
        make_timestamp(10, micros=-1_500_000),
        make_timestamp(12),
        make_timestamp(12, micros=1),
    ]
    data_dir = add_rows(
        tmp_path,
        rate_documents=[
            make_rate_document("EURUSD", [make_bar(0, 1.0)], make_timestamp(10)),
            make_rate_document("EURUSD", [make_bar(0, None)], make_timestamp(9)),
        ],
        position_lines=[
            make_position_line(0, "EURUSD", ingestion_time=time) for time in times
        ],
    )
    matches = stream_position_rate_match(spark, data_dir).select(
        "position_time", "wait_seconds"
    )
    assert_rows(matches, zip(times, [None, 172_800, 1, 0, None], strict=True))


def test_component_var_sums_to_desk_var_and_is_negative_for_hedge(spark):
    returns = make_returns_df(
        spark, {"EURUSD": {0: -0.1, 1: 0.1}, "GBPUSD": {0: -0.05, 1: None}}
    )
    holdings = [
        (day(1), "Spot", "EURUSD", 1000.0, 90.0),
        (day(1), "Spot", "GBPUSD", -400.0, 20.0),
    ]
    schema = "date date, desk string, currency_pair string, exposure_usd double, var_95_usd double"
    book = make_df(spark, holdings, schema)
    components = compute_component_var(book, returns).select(
        "currency_pair", "desk_var_usd", "component_var_usd"
    )
    assert_rows(components, [("EURUSD", 71, 90), ("GBPUSD", 71, -19)])


def test_yellow_and_red_zones_start_at_18_and_27_breaches_in_250_days(spark):
    rows = [
        (day(offset), str(breaches), offset <= breaches)
        for breaches in (17, 18, 26, 27)
        for offset in range(251)
    ]
    zones = assign_zones(
        make_df(spark, rows, "date date, desk string, breach boolean")
    ).where(f"date = '{day(250)}'")
    assert_rows(
        zones.select("breaches", "zone"),
        [(17, "green"), (18, "yellow"), (26, "yellow"), (27, "red")],
    )


def test_zone_is_null_for_single_observation(spark):
    zones = assign_zones(
        make_df(
            spark, [(day(0), "Spot", True)], "date date, desk string, breach boolean"
        )
    )
    assert_rows(zones.select("observations", "zone"), [(1, None)])


def test_desk_backtest_uses_only_next_trading_day(spark):
    returns = make_returns_df(
        spark, {"USDJPY": {0: -0.01, 1: 0.02}, "USDCHF": {0: -0.01, 9: -0.1}}
    )
    holdings = [
        (day(0), pair, "Spot", "LONG", 100.0, "a", make_timestamp(0))
        for pair in ("USDJPY", "USDCHF")
    ]
    positions = make_df(spark, holdings, schemas.POSITIONS)
    assert_rows(
        compute_desk_outcomes(positions, returns), [(day(0), "Spot", 1, 2, False)]
    )


def test_feed_gaps_normalize_desk_name_case_and_whitespace(spark, tmp_path):
    lines = [
        make_position_line(0, "EURUSD"),
        make_position_line(0, "USDJPY"),
        make_position_line(1, "EURUSD", desk="SPOT "),
        make_position_line(3, "EURUSD"),
    ]
    gaps = find_feed_gaps(
        read_table(spark, add_rows(tmp_path, position_lines=lines), "position_lines"),
        day(4),
    )
    assert_rows(gaps, [("Spot", day(2), day(2), 1, False)])


def test_incremental_var_preserves_precision_when_excluding_large_position(spark):
    returns = make_returns_df(spark, {"BIG": {0: -0.0123}, "SMALL": {0: -0.014355}})
    holdings = [(day(0), "BIG", 1e18), (day(0), "SMALL", 1e3)]
    book = make_df(
        spark, holdings, "date date, currency_pair string, exposure_usd double"
    )
    var_without_pair = compute_incremental_var(book, returns).select(
        "currency_pair", "var_without_pair_usd"
    )
    assert_rows(var_without_pair, [("BIG", 14.355), ("SMALL", 1.23e16)])


def test_feed_gap_is_ongoing_when_desk_stops_reporting(spark, tmp_path):
    lines = [
        make_position_line(0, "EURUSD"),
        make_position_line(1, None),
        make_position_line(3, "EURUSD"),
        make_position_line(99, "EURUSD"),
        make_position_line(5, "EURUSD", desk="New"),
    ]
    gaps = find_feed_gaps(
        read_table(spark, add_rows(tmp_path, position_lines=lines), "position_lines"),
        day(6),
    )
    assert_rows(
        gaps, [("Spot", day(1), day(2), 2, False), ("Spot", day(4), day(5), 2, True)]
    )


def test_duplicate_delivery_is_not_counted_as_restatement(spark, tmp_path):
    initial_lines = [make_position_line(0, "EURUSD"), make_position_line(1, "EURUSD")]
    later_lines = [
        make_position_line(0, "EURUSD", ingestion_time=make_timestamp(20)),
        make_position_line(
            1, "EURUSD", 500.0, "SHORT", ingestion_time=make_timestamp(4)
        ),
    ]
    data_dir = add_rows(tmp_path, position_lines=initial_lines + later_lines)
    assert_rows(
        position_restatements(spark, data_dir), [("Spot", day(0), 2, 1, 1, 1.5, 3)]
    )
