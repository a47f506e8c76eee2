"""Column expressions for currency pairs, price changes and position amounts.

The helpers read the `currency_pair`, `direction` and `position_size` columns, and by default `current_rate`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailgauge.methodology import REPORTING_CURRENCY

LONG, SHORT, FLAT = "LONG", "SHORT", "FLAT"
HALF_A_CENT = 0.005


def base_currency() -> Column:
    """Return the base currency, which a long position buys and in which position size is denominated."""
    return F.substring("currency_pair", 1, 3)


def quote_currency() -> Column:
    """Return the currency in which the pair's rate is quoted."""
    return F.right("currency_pair", F.lit(3))


def is_well_formed_pair() -> Column:
    """Check whether the pair consists of two uppercase three-letter codes."""
    return F.col("currency_pair").rlike(r"\A[A-Z]{6}\z")


def is_open() -> Column:
    """Check whether the position is long or short."""
    return F.col("direction").isin(LONG, SHORT)


def in_usd(amount: Column, rate_col: str = "current_rate") -> Column:
    """Convert a base currency amount to USD.

    For cross pairs (no USD leg) the result is in the quote currency; `cross_pair_var_usd` converts those to USD.
    """
    return amount * F.when(base_currency() == REPORTING_CURRENCY, 1.0).otherwise(
        F.col(rate_col).cast("double")
    )


def select_adverse(down_value: Column, up_value: Column) -> Column:
    """Select the value for an adverse rate move: `up_value` for short positions, otherwise `down_value`."""
    return F.when(F.col("direction") == SHORT, up_value).otherwise(down_value)


def zero_unless_open(amount: Column) -> Column:
    """Return the amount for long or short positions. All others get 0, even if the amount is null."""
    return F.when(is_open(), amount).otherwise(0.0)


def apply_direction_sign(amount: Column) -> Column:
    """Return the signed amount: unchanged if long, negated if short, otherwise 0."""
    direction = F.col("direction")
    return (
        F.when(direction == LONG, amount)
        .when(direction == SHORT, -amount)
        .otherwise(0.0)
    )


def value_at_risk(low_tail: Column, high_tail: Column) -> Column:
    """Compute an open position's VaR in base currency, using the upper tail if short and the lower tail otherwise."""
    return F.col("position_size") * F.abs(select_adverse(low_tail, high_tail))


def value_at_risk_usd(low_tail: Column, high_tail: Column) -> Column:
    """Compute VaR in USD, or 0 if the position is not open."""
    return zero_unless_open(in_usd(value_at_risk(low_tail, high_tail)))


def total_size(direction: str) -> Column:
    """Return an aggregate that sums the position sizes in the given direction, or 0 if there are none."""
    return F.zeroifnull(
        F.sum(F.when(F.col("direction") == direction, F.col("position_size")))
    )


def relative_change(price: Column, previous_price: Column) -> Column:
    """Compute the return between two decimal prices to 16 places without overflow; null if `previous_price` is 0."""
    return F.try_divide(price - previous_price, previous_price).cast("decimal(38,16)")
