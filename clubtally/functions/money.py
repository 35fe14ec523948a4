"""Pricing rules. Monetary amounts use decimals to avoid floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

MONEY_TYPE = "decimal(18,2)"


def to_money(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TYPE`, treating null as 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are none."""
    return to_money(F.sum(amount))


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, which Spark sums much faster than decimals."""
    return (to_money(amount) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to a decimal amount, treating null as 0."""
    return (coalesce(cents, lit(0)) * expr("0.01")).cast(MONEY_TYPE)


def has_valid_price() -> Column:
    """Check that `extra_fee` and `gold_discount` are non-null and in range. Never returns null."""
    return expr("""extra_fee IS NOT NULL AND gold_discount IS NOT NULL
           AND extra_fee >= 0 AND gold_discount >= 0 AND gold_discount <= 1""")


def gold_rebate() -> Column:
    """Compute a gold member's discount on `extra_fee`, rounded half-up to cents.

    Rounding applies to each charge's discount, not its price, so line items sum to the bill total.
    """
    return F.round(col("extra_fee") * col("gold_discount"), 2).cast(MONEY_TYPE)


def rebate_if_gold(rebate: Column | str) -> Column:
    """Return the rebate if `is_gold` is true, otherwise 0."""
    return to_money(when(col("is_gold"), to_money(rebate)))
