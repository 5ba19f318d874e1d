"""Exact money arithmetic.

Plans represent amounts as ``bigint`` cents. Integer sums are exact in any order, and Spark
aggregates and shuffles them much faster than wide decimals. The range is about +/-92 quadrillion;
beyond that, products, differences and sums raise an overflow error regardless of ANSI mode.
Amounts are converted back to decimals in a report's final projection.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    nullifzero,
    raise_error,
    rint,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

MONEY_TYPE = "decimal(20,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert a ``decimal(12,2)`` amount to cents.

    Casting to double avoids decimal multiplication. The conversion is lossless, since a double has
    fifteen digits of precision and the amount has twelve.
    """
    return rint(_to_column(amount).cast("double") * 100).cast("bigint")


def line_cents() -> Column:
    """Return an invoice line's unit price times its quantity in cents, or null if either is null."""
    return checked_multiply(to_cents("unit_price"), "quantity")


def checked_multiply(amount: Column | str, count: Column | str) -> Column:
    """Multiply two integers, raising an error on overflow."""
    return _raise_on_overflow(
        try_multiply(amount, count), isnotnull(amount) & isnotnull(count)
    )


def checked_add(amount: Column | str, other: Column | str) -> Column:
    """Add two integers, raising an error on overflow."""
    return _raise_on_overflow(
        try_add(amount, other), isnotnull(amount) & isnotnull(other)
    )


def checked_subtract(amount: Column | str, other: Column | str) -> Column:
    """Subtract one integer from another, raising an error on overflow."""
    return _raise_on_overflow(
        try_subtract(amount, other), isnotnull(amount) & isnotnull(other)
    )


def summed(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum over a group or window, raising an error on overflow."""
    result = try_sum(amount)
    n_values = F.count(amount)
    if over is not None:
        result = result.over(over)
        n_values = n_values.over(over)
    return _raise_on_overflow(result, n_values > 0)


def cents_to_money(amount_in_cents: Column | str) -> Column:
    """Convert cents to an amount with two decimal places."""
    return (to_decimal(amount_in_cents) * expr("0.01")).cast(MONEY_TYPE)


def revenue_column() -> Column:
    """Convert a plan's ``cents`` column to a report's ``revenue`` column."""
    return cents_to_money("cents").alias("revenue")


def to_decimal(number: Column | str) -> Column:
    """Cast a ``bigint`` to a decimal, so that products can use up to 38 digits of precision."""
    return _to_column(number).cast("decimal(19,0)")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return one ``bigint`` as a percentage of another, to two decimals; null if ``total`` is zero."""
    return (_truncated_divide(part, 100_000, total) * expr("0.001")).cast(MONEY_TYPE)


def divide_money(amount_in_cents: Column | str, count: Column | str) -> Column:
    """Divide cents by ``count`` and return a decimal amount, or null if ``count`` is zero."""
    return (_truncated_divide(amount_in_cents, 10, count) * expr("0.001")).cast(
        MONEY_TYPE
    )


def _raise_on_overflow(result: Column, expect_non_null: Column) -> Column:
    overflow_error = raise_error(
        "ARITHMETIC_OVERFLOW: an amount is too large to be exact"
    )
    return coalesce(result, when(expect_non_null, overflow_error))


def _truncated_divide(
    dividend: Column | str, factor: int, divisor: Column | str
) -> Column:
    """Return ``dividend * factor / divisor``, truncated towards zero.

    Callers truncate to three decimal places and then round to two, half away from zero. This is
    exact, whereas plain decimal division would round twice and could push a quotient just below a
    midpoint onto it. Decimals are slow, so they are only a fallback for ``bigint`` overflow.
    """
    divisor = nullifzero(divisor)
    bigint_product = try_multiply(dividend, lit(factor))
    decimal_product = to_decimal(dividend) * factor
    return coalesce(
        call_function("div", bigint_product, divisor),
        ((decimal_product - decimal_product % divisor) / divisor).cast("decimal(25,0)"),
    )
