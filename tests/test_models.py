"""Check models against brute-force calculations, held-out outcomes and simulations with known ground truth."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.market.returns import return_series
from tailgauge.methodology import TRAINING_CUTOFF
from tailgauge.models import clusters, regimes
from tailgauge.models.breaches import predict_breaches, var_breach_model
from tailgauge.models.clusters import MEASURES, cluster_pairs, pair_risk_clusters
from tailgauge.models.factors import principal_factors, return_principal_factors
from tailgauge.models.forecast import forecast_volatility, volatility_forecast
from tailgauge.models.garch import fit_garch, garch_volatility_fit
from tailgauge.models.regimes import fit_regimes, label_regimes, volatility_regimes
from tailgauge.session import scoped_settings
from tests.building import day, make_df, make_returns_df
from tests.comparing import assert_rows, get_reference_rows


@pytest.fixture(params=["wild_data", "sample_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def build_return_matrix(data_dir: str, fewest: int = 1) -> pd.DataFrame:
    """Pivot returns into a date-by-pair matrix, keeping pairs with at least `fewest` non-null returns."""
    returns_pdf = pd.DataFrame(
        get_reference_rows("daily_returns", data_dir, where="daily_return IS NOT NULL")
    )
    matrix = returns_pdf.pivot(
        index="date", columns="currency_pair", values="daily_return"
    ).sort_index()
    return matrix.loc[:, matrix.count() >= fewest].dropna(how="all")


def compute_reference_garch(returns: np.ndarray, alpha, beta):
    long_run_variance = np.mean(returns**2)
    variance, log_likelihood = long_run_variance, 0.0
    for value in returns:
        log_likelihood = log_likelihood - 0.5 * (np.log(variance) + value**2 / variance)
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * value**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_fit_matches_reference_and_is_no_worse_than_grid_search(spark, data):
    matrix = build_return_matrix(data, fewest=100)
    grid = np.array([(a / 20, b / 20) for a in range(20) for b in range(20 - a)]).T
    fits = garch_volatility_fit(spark, data).collect()
    assert sorted(fit.currency_pair for fit in fits) == sorted(
        matrix.columns[matrix.abs().sum() > 0]
    )
    for fit in fits:
        returns = matrix[fit.currency_pair].dropna().to_numpy()
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.return_count, fit.long_run_variance) == pytest.approx(
            (len(returns), np.mean(returns**2))
        )
        assert fit[-2:] == pytest.approx(
            compute_reference_garch(returns, fit.alpha, fit.beta), rel=1e-10
        )
        assert (
            fit.log_likelihood
            >= compute_reference_garch(returns, *grid)[0].max() - 1e-8
        )


def test_garch_recovers_simulation_parameters(spark):
    variance, values = 1e-4, []
    for shock in np.random.default_rng(1).normal(size=8000):
        values.append(shock * variance**0.5)
        variance = 0.05 * 1e-4 + 0.12 * values[-1] ** 2 + 0.83 * variance
    series = {
        "EURUSD": dict(enumerate(values)),
        "PEGUSD": dict.fromkeys(range(200), 0.0),
    }
    (fit,) = fit_garch(make_returns_df(spark, series)).collect()
    assert (fit.alpha, fit.beta) == pytest.approx((0.12, 0.83), abs=0.025)


def test_volatility_forecast_outperforms_naive_baseline_on_holdout(spark, sample_data):
    expected = []
    for pair, column in build_return_matrix(sample_data).items():
        rolling_vol = (column.dropna() ** 2).rolling(5).apply(np.mean, raw=True) ** 0.5
        for i in range(29, len(rolling_vol) - 5):
            if rolling_vol.index[i] >= TRAINING_CUTOFF:
                expected.append(
                    (
                        rolling_vol.index[i],
                        pair,
                        rolling_vol.iloc[i + 5],
                        rolling_vol.iloc[i],
                    )
                )
    forecasts_df = volatility_forecast(spark, sample_data)
    assert_rows(forecasts_df.drop("predicted_volatility"), expected)
    pdf = forecasts_df.toPandas()
    model_error = np.linalg.norm(pdf.predicted_volatility - pdf.actual_volatility)
    naive_error = np.linalg.norm(pdf.naive_volatility - pdf.actual_volatility)
    assert model_error < 0.92 * naive_error
    assert pdf.predicted_volatility.between(0, 1).all()


def test_breach_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, sample_data
):
    scored_df = var_breach_model(spark, sample_data)
    outcomes = get_reference_rows(
        "var_backtest", sample_data, where=f"date >= '{TRAINING_CUTOFF}'"
    )
    assert_rows(
        scored_df.drop("breach_probability"),
        [[row[name] for name in scored_df.columns[:4]] for row in outcomes],
    )
    pdf = scored_df.toPandas()
    breach_count = pdf.breach.sum()
    non_breach_count = (~pdf.breach).sum()
    roc_auc = (
        pdf.breach_probability.rank()[pdf.breach].mean() - (breach_count + 1) / 2
    ) / non_breach_count
    assert roc_auc > 0.6
    assert pdf.breach_probability.mean() == pytest.approx(pdf.breach.mean(), abs=0.02)
    assert pdf.breach_probability.between(0, 1).all()


def test_predictions_have_no_lookahead_bias(spark, sample_data):
    datasets = open_datasets(spark, sample_data)
    returns_df = datasets.returns
    positions_df = datasets.desk_positions
    perturbed_df = returns_df.withColumn(
        "daily_return", F.expr("daily_return * IF(date > '2025-09-10', -3, 1)")
    )

    def collect_predictions_through_cutoff(input_df):
        forecasts_df = forecast_volatility(input_df).drop("actual_volatility")
        probabilities_df = predict_breaches(positions_df, input_df).drop("breach")
        regimes_df = label_regimes(return_series(input_df), regimes.FIRST_GUESS).drop(
            "turbulence_probability", "regime"
        )
        return [
            sorted(df.where("date <= '2025-09-10'").collect())
            for df in (forecasts_df, probabilities_df, regimes_df)
        ]

    assert collect_predictions_through_cutoff(
        perturbed_df
    ) == collect_predictions_through_cutoff(returns_df)


def test_predictions_handle_extreme_data_and_empty_training_set(spark, wild_data):
    datasets = open_datasets(spark, wild_data)
    returns_df = datasets.returns
    positions_df = datasets.desk_positions
    assert (
        forecast_volatility(returns_df, day(30))
        .toPandas()
        .predicted_volatility.between(0, 100)
        .all()
    )
    assert (
        predict_breaches(positions_df, returns_df, day(30))
        .toPandas()
        .breach_probability.between(0, 1)
        .all()
    )
    untrained_pdf = forecast_volatility(returns_df, date(2000, 1, 1)).toPandas()
    assert len(untrained_pdf) and untrained_pdf.predicted_volatility.equals(
        untrained_pdf.naive_volatility
    )
    assert set(
        predict_breaches(positions_df, returns_df, date(2000, 1, 1))
        .toPandas()
        .breach_probability
    ) == {0.05}


def test_models_can_be_trained_on_degenerate_examples(spark):
    constant_vol_df = make_returns_df(
        spark,
        {"EURUSD": {day_offset: 0.01 * (-1) ** day_offset for day_offset in range(80)}},
    )
    for cutoff in (day(35), day(60)):
        assert list(
            forecast_volatility(constant_vol_df, cutoff)
            .toPandas()
            .predicted_volatility.round(4)
            .unique()
        ) == [0.01]
    position_rows = [
        (day(day_offset), "EURUSD", "Spot", "LONG", size)
        for day_offset, size in enumerate([5.0, -5.0] * 20)
    ]
    schema = "date date, currency_pair string, desk string, direction string, position_size double"
    positions_df = make_df(spark, position_rows, schema)
    assert (
        predict_breaches(positions_df, constant_vol_df, day(20))
        .toPandas()
        .breach_probability.between(0, 1)
        .all()
    )


def assert_valid_clusters(pdf: pd.DataFrame) -> None:
    features = pdf[MEASURES]
    scaled_features = ((features - features.mean()) / features.std(ddof=0)).loc[
        :, features.nunique() > 1
    ]
    centroids = scaled_features.groupby(pdf.cluster).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(
        range(1, min(4, len(features.drop_duplicates())) + 1)
    )
    assert (squared_distances.argmin(axis=1) + 1 == pdf.cluster).mean() >= 0.995
    assert (
        squared_distances[np.arange(len(pdf)), pdf.cluster - 1].sum()
        <= (scaled_features**2).to_numpy().sum() / 2
    )
    assert pdf.groupby("cluster").volatility.mean().is_monotonic_increasing


def test_risk_clusters_form_converged_kmeans_solution(spark, data):
    matrix = build_return_matrix(data, fewest=30)
    clusters_df = pair_risk_clusters(spark, data)
    profiles = zip(
        matrix, matrix.std(), matrix.quantile(0.05), matrix.quantile(0.95), strict=True
    )
    assert_rows(clusters_df.drop("cluster"), profiles)
    assert_valid_clusters(clusters_df.toPandas())


@pytest.mark.parametrize(
    "volatilities",
    [
        [0.1],
        [0.1] * 3,
        [0.1, 0.1, 0.2],
        [1e-9, 2e-9, 3e-9, 3e-9, 5.0],
        np.random.default_rng(0).lognormal(size=3000).tolist(),
    ],
    ids=["one", "all equal", "two distinct", "one far off", "many"],
)
def test_risk_clustering_handles_edge_case_profiles(spark, volatilities):
    rows = [
        (str(index), value, -value, 0.3) for index, value in enumerate(volatilities)
    ]
    profiles_df = make_df(
        spark,
        rows,
        "currency_pair string, volatility double, percentile_5 double, percentile_95 double",
    )
    assert_valid_clusters(cluster_pairs(profiles_df).toPandas())


def test_principal_factors_match_numpy_svd(spark, data):
    matrix = build_return_matrix(data, fewest=30).fillna(0)
    _, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(), full_matrices=False
    )
    explained_variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (
            factor + 1,
            pair,
            loading * np.sign(max(components[factor], key=abs)),
            explained_variance_ratios[factor],
        )
        for factor in range(3)
        for pair, loading in zip(matrix, components[factor], strict=True)
    ]
    assert_rows(return_principal_factors(spark, data), expected)


def test_zero_variance_factors_are_excluded(spark):
    returns = np.random.default_rng(0).normal(0, 0.01, 40)
    pegged = {"PEGUSD": dict.fromkeys(range(40), 0.003)}
    anticorrelated = {
        "EURUSD": dict(enumerate(3 * returns)),
        "USDCHF": dict(enumerate(-4 * returns)),
    }
    single_factor_df = make_returns_df(spark, anticorrelated | pegged)
    assert_rows(
        principal_factors(single_factor_df),
        [(1, "EURUSD", -0.6, 1), (1, "USDCHF", 0.8, 1), (1, "PEGUSD", 0, 1)],
    )
    assert principal_factors(make_returns_df(spark, pegged)).count() == 0


def test_regime_model_generalizes_to_unseen_pairs(spark):
    rng = np.random.default_rng(2)
    is_turbulent = np.cumsum(rng.random((40, 500)) < 0.02, axis=1) % 2 == 1
    values = (
        rng.normal(size=is_turbulent.shape)
        * np.where(is_turbulent, 3, 1)
        * rng.uniform(0.001, 0.02, (40, 1))
    )
    returns_by_pair = {
        f"{pair:02}": dict(enumerate(values[pair, : 500 - pair])) for pair in range(40)
    }
    series_df = return_series(make_returns_df(spark, returns_by_pair))
    model = fit_regimes(series_df.where("currency_pair < '30'"))
    assert np.diag(model.transitions) == pytest.approx([0.98, 0.98], abs=0.01)
    assert model.variances[1] / model.variances[0] == pytest.approx(9, rel=0.2)
    pdf = label_regimes(series_df.where("currency_pair >= '30'"), model).toPandas()
    true_labels = is_turbulent[
        pdf.currency_pair.astype(int),
        [(return_date - day(0)).days for return_date in pdf.date],
    ]
    assert ((pdf.regime == "turbulent") == true_labels).mean() > 0.93
    assert ((pdf.filtered_probability > 0.5) == true_labels).mean() > 0.87


def test_every_return_is_labeled_and_turbulent_regime_is_more_volatile(spark, data):
    matrix = build_return_matrix(data)
    pdf = volatility_regimes(spark, data).toPandas()
    assert (
        len(pdf)
        == len(pdf.drop_duplicates(["date", "currency_pair"]))
        == matrix.count().sum()
    )
    assert pdf.turbulence_probability.between(0, 1).all()
    median_magnitude = (
        (pdf.daily_return.abs() / pdf.currency_pair.map(matrix.std()))
        .groupby(pdf.regime)
        .median()
    )
    assert median_magnitude["turbulent"] > 1.5 * median_magnitude["calm"]


@pytest.mark.parametrize(
    "job",
    [volatility_forecast, var_breach_model, pair_risk_clusters, volatility_regimes],
)
def test_model_output_is_independent_of_partitioning(spark, sample_data, job):
    baseline = sorted(job(spark, sample_data).collect())
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 5,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, shuffle_conf):
        assert sorted(job(spark, sample_data).collect()) == baseline


@pytest.mark.parametrize(
    ("module", "job"), [(clusters, pair_risk_clusters), (regimes, volatility_regimes)]
)
def test_fit_raises_when_not_converged(spark, sample_data, monkeypatch, module, job):
    monkeypatch.setattr(module, "MOST_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        job(spark, sample_data)
