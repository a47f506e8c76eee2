"""Streaming job that maintains each pair's latest Value-at-Risk between daily runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.functions.windows import pair_window, unbounded_frame
from tailgauge.market.lookback import filter_to_lookback
from tailgauge.market.rates import CLOSE_PRECEDENCE, close_versions
from tailgauge.market.returns import compute_returns
from tailgauge.methodology import LOOKBACK
from tailgauge.risk.fact import compute_var_history, with_positions
from tailgauge.risk.positions import POSITION_PRECEDENCE, clean_position_lines
from tailgauge.schemas import PAIR_DAY, POSITIONS
from tailgauge.sources.feeds import watching
from tailgauge.storage.derived import get_start_dates, get_preceding_rows, rows_since
from tailgauge.storage.scratch import materialize
from tailgauge.storage.warehouse import open_tables
from tailgauge.streaming.flows import run_foreach_batch_with_name
from tailgauge.streaming.state import refresh_from_state

# Both feeds share one state table, so a batch updates both atomically. Each leaves the other's columns null.
STATE_SCHEMA = f"feed string, {POSITIONS}, open decimal(18,6), close decimal(18,6)"
PRECEDENCE = list(dict.fromkeys(CLOSE_PRECEDENCE + POSITION_PRECEDENCE))

LATEST_VAR_SCHEMA = (
    "currency_pair string, date date, desk string, direction string, position_size double, "
    "current_rate decimal(18,6), var_95_usd double"
)


def stream_latest_var(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each pair's latest Value-at-Risk as rates, positions and their corrections arrive."""
    tables = open_tables(spark, warehouse)
    state = tables.table("latest_var_state", STATE_SCHEMA, by_month=True)
    latest_var = tables.table("latest_var", LATEST_VAR_SCHEMA)

    def build_patch(changed_keys: DataFrame) -> DataFrame:
        return _compute_latest_var_patch(
            latest_var.read(), state.read(), get_start_dates(changed_keys)
        )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        state.upsert(batch, [*PAIR_DAY, "feed"], PRECEDENCE, batch_name)
        refresh_from_state(
            latest_var,
            ["currency_pair"],
            state,
            _compute_latest_var_by_pair,
            build_patch,
        )

    with watching(spark, data_dir, files_per_batch) as source:
        closes = close_versions(source.rates()).withColumn("feed", F.lit("rates"))
        positions = clean_position_lines(source.positions()).withColumn(
            "feed", F.lit("positions")
        )
        combined_feeds = closes.unionByName(positions, allowMissingColumns=True)
        run_foreach_batch_with_name(
            combined_feeds, process_batch, tables.progress("latest_var", source.name)
        )
    return latest_var.read()


def _compute_latest_var_patch(
    latest_var: DataFrame, state: DataFrame, start_dates: DataFrame
) -> DataFrame:
    """Compute the patch for changes since each pair's start date, using only those days and their lookback window.

    A pair's full history is recomputed only if its latest VaR was in that date range and none remains there.
    """
    lookback_starts = start_dates.withColumn(
        "since", F.date_sub("since", LOOKBACK.days)
    )
    recent_state = rows_since(state, lookback_starts).union(
        get_preceding_rows(state.where(F.col("feed") == "rates"), lookback_starts, 1)
    )
    updated_var = materialize(
        rows_since(_compute_latest_var_by_pair(recent_state), start_dates)
    )
    stale_pairs = (
        rows_since(latest_var, start_dates)
        .join(updated_var, "currency_pair", "anti")
        .select("currency_pair")
    )
    if stale_pairs.isEmpty():
        return updated_var
    fallback_var = stale_pairs.join(
        _compute_latest_var_by_pair(state.join(stale_pairs, "currency_pair", "semi")),
        "currency_pair",
        "left",
    )
    return updated_var.unionByName(fallback_var).withColumn(
        "is_deleted", F.isnull("date")
    )


def _compute_latest_var_by_pair(state: DataFrame) -> DataFrame:
    """Compute VaR for each pair's last held date, finding that date first to collect only its lookback window."""
    feed = F.col("feed")
    day = F.col("date")
    last_held = F.col("last_held")
    closes = state.where(feed == "rates").select(*PAIR_DAY, "close")
    history = compute_returns(with_positions(closes, state.where(feed == "positions")))
    with_last_held = history.withColumn(
        "last_held",
        F.max(F.when(F.col("is_held"), day)).over(unbounded_frame(pair_window())),
    )
    latest_var = compute_var_history(
        filter_to_lookback(with_last_held, last_held)
    ).where(day == last_held)
    return latest_var.select(
        "currency_pair",
        "date",
        "desk",
        "direction",
        "position_size",
        "current_rate",
        "var_95_usd",
    )
