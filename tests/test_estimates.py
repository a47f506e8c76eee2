"""Check approximate and numerical jobs against brute-force calculations."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tailgauge.market.tails import approx_return_tails
from tailgauge.risk.books import load_book_and_returns
from tailgauge.risk.correlations import correlate_holdings
from tailgauge.risk.fact import compute_position_var
from tailgauge.risk.sampling_error import (
    compute_bootstrap_standard_errors,
    var_sampling_error,
)
from tailgauge.sources.coverage import approx_distinct_holdings, estimate_coverage
from tests.building import day, make_df, make_returns_df
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows,
    get_reference_rows,
)


@pytest.fixture(params=["wild_data", "sample_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_pooled_quantiles_are_within_rank_error_tolerance(spark, data):
    returns_by_period = defaultdict(list)
    for row in get_reference_rows("daily_returns", data):
        for period in (
            ("all", row["date"].isoformat()[:7])
            if row["daily_return"] is not None
            else ()
        ):
            returns_by_period[period].append(row["daily_return"])
    rows = sorted(approx_return_tails(spark, data).collect())
    assert len(rows) == 5 * len(returns_by_period)
    assert rows == sorted(rows, key=lambda row: (row.period, row.quantile_return))
    for period, probability, count, quantile in rows:
        values = sorted(returns_by_period[period])
        min_rank = math.floor((float(probability) - 0.001) * count)
        max_rank = math.ceil((float(probability) + 0.001) * count) + 1
        assert count == len(values)
        assert (
            values[max(min_rank, 1) - 1] <= quantile <= values[min(max_rank, count) - 1]
        )


def test_coverage_estimates_are_close_to_exact_distinct_counts(spark, data):
    lines_by_period = defaultdict(list)
    for row in get_reference_rows("typed_lines", data):
        for period in (
            ("all", str(row["date"]), str(row["date"])[:7]) if row["date"] else ()
        ):
            lines_by_period[period].append((row["currency_pair"], row["desk"]))
    rows = approx_distinct_holdings(spark, data).collect()
    assert sorted(row.period for row in rows) == sorted(lines_by_period)
    for row in rows:
        pairs, desks = (
            {name for name in names if name is not None}
            for names in zip(*lines_by_period[row.period], strict=True)
        )
        holdings = {
            holding for holding in lines_by_period[row.period] if None not in holding
        }
        assert row.line_count == len(lines_by_period[row.period])
        assert row[2:] == pytest.approx(
            (len(pairs), len(desks), len(holdings)), rel=0.02
        )


def test_high_cardinality_coverage_is_unaffected_by_duplicates_and_partitioning(spark):
    lines_df = spark.range(200_000).selectExpr(
        "string(date_add(DATE '2025-01-01', int(log2(id + 1)))) AS date",
        "string(id DIV 50) AS currency_pair",
        "string(id % 700) AS desk",
    )
    baseline = sorted(
        estimate_coverage(lines_df.coalesce(1)).drop("line_count").collect()
    )
    assert baseline[-1][1:] == pytest.approx((4000, 700, 200_000), rel=0.03)
    assert (
        sorted(
            estimate_coverage(lines_df.union(lines_df).repartition(7))
            .drop("line_count")
            .collect()
        )
        == baseline
    )


def test_sampling_error_matches_exhaustive_bootstrap(spark):
    series = {
        "ONE": [0.01],
        "TWO": [0.02, -0.01],
        "SAME": [0.013] * 4,
        "TIED": [0.01, -0.03, 0.01, 0.0, 0.02, -0.004],
    }
    trailing_returns = {
        pair: dict(enumerate(values, start=1 - len(values)))
        for pair, values in series.items()
    }
    returns_df = make_returns_df(spark, trailing_returns)
    schema = "date date, currency_pair string, direction string, position_size double"
    for direction, probability in (("LONG", 0.05), ("SHORT", 0.95)):
        positions_df = make_df(
            spark, [(day(0), pair, direction, -1000.0) for pair in series], schema
        )
        resamples = {
            pair: list(product(values, repeat=len(values)))
            for pair, values in series.items()
        }
        quantiles_by_pair = {
            pair: np.quantile(samples, probability, axis=1)
            for pair, samples in resamples.items()
        }
        expected = [
            (pair, np.std(1000 * abs(quantiles)))
            for pair, quantiles in quantiles_by_pair.items()
        ]
        errors_df = compute_bootstrap_standard_errors(
            compute_position_var(positions_df, returns_df)
        )
        assert_rows(errors_df.select("currency_pair", "standard_error_usd"), expected)


def test_sampling_error_matches_monte_carlo_bootstrap(spark, data):
    positions = [
        row
        for row in get_reference_rows("latest_fact", data)
        if row["side"] and row["var_95_usd"] is not None
    ]
    scenarios = defaultdict(list)
    scenario_filter = f"date = '{positions[0]['date']}' AND scenario_return IS NOT NULL"
    for row in get_reference_rows("trailing_lookback", data, where=scenario_filter):
        scenarios[row["currency_pair"]].append(row["scenario_return"])
    actual_by_pair = {
        row.currency_pair: row for row in var_sampling_error(spark, data).collect()
    }
    assert len(actual_by_pair) == len(positions)
    for row in positions:
        values = sorted(scenarios[row["currency_pair"]])
        resamples = np.random.default_rng(0).choice(values, (50_000, len(values)))
        var_estimates = (
            row["position_size"]
            * row["to_usd"]
            * abs(np.quantile(resamples, 0.5 - 0.45 * row["side"], axis=1))
        )
        assert actual_by_pair[row["currency_pair"]][1:3] == pytest.approx(
            (row["var_95_usd"], len(values))
        )
        assert actual_by_pair[row["currency_pair"]].standard_error_usd == pytest.approx(
            var_estimates.std(), rel=0.04, abs=1e-6
        )


def test_correlations_are_independent_of_tile_size(spark, data):
    correlations_df = correlate_holdings(
        *load_book_and_returns(spark, data), pairs_per_tile=2
    )
    assert_matches_reference_sql(correlations_df, "pair_correlations", data)


def test_correlation_handles_near_zero_variance_on_overlapping_days(spark):
    noise = np.random.default_rng(0).normal(0, 0.01, 40)
    series = {
        "BUSY": dict(enumerate(noise)),
        "FAINT": dict(enumerate(0.1 + noise * 1e-5)) | {50: 0.0},
        "STUCK": dict.fromkeys(range(40), 0.1) | {60: 0.003},
        "UNSEEN": {0: None},
    }
    book_df = make_df(
        spark, [("Spot", pair) for pair in series], "desk string, currency_pair string"
    )
    actual_df = correlate_holdings(book_df, make_returns_df(spark, series)).where(
        "pair_a = 'BUSY'"
    )
    expected = [("FAINT", 40, 1), ("STUCK", 40, None), ("UNSEEN", 0, None)]
    assert_rows(actual_df.select("pair_b", "common_days", "correlation"), expected)
