"""Schemas for the input tables and the tables persisted by the daily run."""

BARS = "array<struct<t:bigint, o:double, c:double, h:double, l:double, n:bigint, v:double, vw:double>>"

_LANDED_FILES = "file_path string, modified_at timestamp, body string"

INPUT_TABLES = {
    "instruments": "currency_pair string, base_size string",
    "desk_limits": "desk string, valid_from date, var_limit_usd double",
    "rate_documents": f"source_file string, ticker string, results {BARS}, ingestion_time timestamp",
    "position_lines": (
        "date string, currency_pair string, desk string, direction string, position_size double, "
        "source_file string, ingestion_time timestamp"
    ),
    "rate_files": _LANDED_FILES,
    "position_files": _LANDED_FILES,
}

RAW_RATES = f"{INPUT_TABLES['rate_documents']}, run int"

RAW_POSITIONS = f"{INPUT_TABLES['position_lines']}, file_path string, run int"

RATES = (
    "date date, currency_pair string, open decimal(18,6), close decimal(18,6), high decimal(18,6), "
    "low decimal(18,6), number_of_transactions int, trading_volume bigint, vwap decimal(18,6), "
    "source_file string, ingestion_time timestamp"
)

STAGED_RATES = f"{RATES}, processed_time timestamp"

POSITIONS = (
    "date date, currency_pair string, desk string, direction string, position_size double, "
    "source_file string, ingestion_time timestamp"
)

RETURNS = (
    "date date, currency_pair string, close_rate decimal(18,6), prev_close_rate decimal(18,6), "
    "daily_return decimal(18,16), processed_time timestamp"
)

FACT = (
    "date date, currency_pair string, desk string, position_size double, direction string, "
    "percentile_5 double, percentile_95 double, var_95_base_currency double, var_95_usd double, "
    "volatility_30d double, current_rate decimal(18,6)"
)

DESK_FACT = f"{FACT}, exposure_usd double"

RESCUED_VALUES = (
    "run int, feed string, file_path string, line_number int, field string, reason string, raw_value string, "
    "path string, json_type string"
)

FEED_SHAPES = "run int, feed string, path string, json_type string, value_count bigint, rescued_count bigint"

PAIR_DAY = ["currency_pair", "date"]
DESK_PAIR_DAY = ["currency_pair", "date", "desk"]
