"""SQL builders for exact money arithmetic and statistics that handle constant or empty input."""

from tillhouse.functions.parsing import to_decimal

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def divide_to_cents(amount: str, divisor: str, sql_type: str = MONEY) -> str:
    """Divide by an integer and round once, half away from zero; null if the divisor is 0.

    Spark's decimal division rounds to a fixed scale first, which can cause double rounding at a
    half cent. Integer division into half cents is exact and keeps enough precision for rounding.
    """
    return f"CAST((({amount}) * 200 DIV nullif({divisor}, 0)) * 0.005 AS {sql_type})"


def parse_unrounded_amount(text: str) -> str:
    """Parse an amount below 10^12 without rounding it to cents, for :func:`divide_to_cents`.

    Decimal places after the third cannot affect the number of half cents, so they are truncated
    rather than rounded.
    """
    truncated = rf"regexp_replace({text}, r'(\.[0-9]{{3}})[0-9]+ *\z', '$1')"
    return to_decimal(truncated, "decimal(34,22)")


def sum_money(amount: str) -> str:
    """Build an aggregate for the exact sum of amounts, defaulting to 0."""
    return f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TOTAL})"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the unrounded ratio; null if the denominator is 0."""
    return f"CAST({numerator} AS double) / nullif(CAST({denominator} AS double), 0)"


def regression_slope(x: str, y: str) -> str:
    """Build an aggregate for the least-squares slope of y on x; null if x is constant."""
    return f"if({_is_non_constant(x)}, try_divide(covar_pop({x}, {y}), var_pop({x})), NULL)"


def correlation(x: str, y: str) -> str:
    """Build an aggregate for the Pearson correlation; null if either input is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode.
    """
    corr_expr = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"if({_is_non_constant(x)} AND {_is_non_constant(y)}, {corr_expr}, NULL)"


def _is_non_constant(expr: str) -> str:
    """Compare min and max, since the floating-point variance of equal values can be nonzero."""
    return f"min({expr}) < max({expr})"
