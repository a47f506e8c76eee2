"""Risk methodology parameters, used as job defaults."""

from datetime import date
from decimal import Decimal
from typing import NamedTuple


class Lookback(NamedTuple):
    """A scenario window: the latest `rows` returns dated at most `days` calendar days before the as-of date."""

    rows: int
    days: int


REPORTING_CURRENCY = "USD"
REPORTING_START = date(2025, 1, 1)
CONFIDENCE = Decimal("0.95")
LOOKBACK = Lookback(rows=30, days=35)
VOLATILITY_ROWS = 30
TREND_ROWS = 30
IMPLAUSIBLE_MOVE = Decimal("0.15")
STRESS_MOVE = 0.01
TRAINING_CUTOFF = date(2025, 9, 1)
