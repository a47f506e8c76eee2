"""Job registry for the CLI. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tailgauge.market import (
    checks,
    conversion,
    history,
    resampling,
    scenarios,
    tails,
    volatility,
)
from tailgauge.models import breaches, clusters, factors, forecast, garch, regimes
from tailgauge.plans import daily, fact_changes, lineage, monitor, refresh
from tailgauge.risk import (
    backtest,
    controls,
    correlations,
    desks,
    diversification,
    first_reported,
    limits,
    measures,
    reports,
    sampling_error,
    stress,
    traffic_light,
    valuation,
)
from tailgauge.sources import (
    coverage,
    desk_feeds,
    downloads,
    inference,
    instruments,
    rescue,
)
from tailgauge.streaming import (
    feed_health,
    ingest,
    jump_alerts,
    latest_var,
    net_positions,
    rate_match,
)

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Loading": (
        daily.daily_risk_run,
        ingest.rate_files_ingest,
        ingest.position_files_ingest,
        ingest.rate_bars_flatten,
        ingest.rates_upsert,
        ingest.positions_upsert,
        ingest.desk_positions_upsert,
        downloads.rate_pull_plan,
        downloads.pair_backfill_plan,
    ),
    "Value-at-Risk": (
        refresh.daily_returns,
        scenarios.trailing_lookback,
        scenarios.lookback_percentiles,
        refresh.var_fact,
        refresh.desk_var_fact,
        fact_changes.var_fact_changes,
        first_reported.var_as_first_reported,
    ),
    "Risk monitor": (
        monitor.risk_monitor_refresh,
        reports.total_var,
        reports.stress_loss,
        reports.latest_var_change,
        reports.daily_var_history,
        reports.current_var_rank,
        reports.var_by_pair,
        reports.var_delta,
        reports.var_trend,
        reports.volatility_trend,
        reports.risk_concentration,
    ),
    "Data quality": (
        refresh.expectation_report,
        instruments.instrument_check,
        rescue.feed_field_rescue,
        inference.feed_schema_inference,
        coverage.approx_distinct_holdings,
        history.rate_version_history,
        lineage.source_file_impact,
        checks.suspect_rates,
        checks.cross_rate_check,
        controls.unpriced_positions,
        controls.overwritten_desk_positions,
        controls.position_band_check,
        desk_feeds.missing_desk_reports,
        desk_feeds.position_restatements,
    ),
    "Other measures and backtests": (
        measures.expected_shortfall,
        measures.ten_day_var,
        measures.ewma_var,
        measures.filtered_historical_var,
        measures.var_parameter_grid,
        sampling_error.var_sampling_error,
        backtest.var_backtest,
        backtest.var_coverage_test,
        traffic_light.desk_traffic_light,
        volatility.market_volatility,
        tails.approx_return_tails,
    ),
    "Desks and portfolios": (
        diversification.diversified_desk_var,
        diversification.incremental_var_by_pair,
        diversification.component_var,
        stress.historical_stress_replay,
        stress.stressed_var,
        stress.best_hedge_pair,
        correlations.pair_correlations,
        correlations.correlated_pair_groups,
        desks.var_change_attribution,
        limits.var_limit_usage,
        desks.desk_var_trend,
        desks.desk_var_rollup,
        backtest.desk_drawdown,
        controls.position_turnover,
    ),
    "Currencies": (
        conversion.usd_conversion_rates,
        valuation.cross_pair_var_usd,
        valuation.currency_shock_exposure,
        valuation.positions_asof_valuation,
        resampling.rate_bars_resample,
    ),
    "Between daily runs": (
        feed_health.stream_feed_health,
        jump_alerts.stream_rate_jump_alerts,
        net_positions.stream_net_positions,
        rate_match.stream_position_rate_match,
        latest_var.stream_latest_var,
    ),
    "Models": (
        garch.garch_volatility_fit,
        forecast.volatility_forecast,
        regimes.volatility_regimes,
        breaches.var_breach_model,
        clusters.pair_risk_clusters,
        factors.return_principal_factors,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
