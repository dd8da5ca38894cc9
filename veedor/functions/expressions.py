"""SQL expression builders for literals, aliases, sums and ratios."""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str | int | float | Decimal | date) -> str:
    """Format a Python value as a Spark SQL literal, escaping strings and typing floats as doubles."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def named_columns(**expressions: str) -> list[Column]:
    """Build one column per SQL expression, aliased to its keyword."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an exact-match IN predicate: null for a null input, but always false with no values."""
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def clamp(expression: str, low: int | date, high: int | date) -> str:
    """Clamp a non-null expression to the range [low, high]."""
    return f"greatest({literal(low)}, least({literal(high)}, {expression}))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0.

    Dividing two decimal sums directly would keep only six decimal places.
    """
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Divide counts or amounts, rounding half away from zero without floating-point error."""
    scale = 10**places
    dividend, divisor = (
        f"abs(CAST({operand} AS DECIMAL(34, 2)))"
        for operand in (numerator, denominator)
    )
    scaled_quotient = (
        f"({2 * scale} * {dividend} + {divisor}) DIV (2 * nullif({divisor}, 0))"
    )
    return f"(IF(({numerator} < 0) = ({denominator} < 0), 1, -1) * ({scaled_quotient}) / {scale})"


def total(amount: str, where: str | None = None) -> str:
    """Sum an amount over matching rows as an exact decimal; null if there are no non-null values."""
    filtered_amount = f"IF({where}, {amount}, NULL)" if where else amount
    return f"CAST(sum({filtered_amount}) AS DECIMAL(38, 2))"


def total_or_zero(amount: str, where: str | None = None) -> str:
    """Sum an amount like ``total``, returning 0 instead of null."""
    return f"coalesce({total(amount, where)}, 0)"


def herfindahl_index(amount: str) -> str:
    """Compute the Herfindahl-Hirschman index of a group with one row per supplier.

    The sum of squared shares equals the sum of squares over the squared sum, so it is a plain
    aggregate and needs neither a window nor a join to the group's total.
    """
    sum_of_squares = f"sum(pow({amount}, 2))"
    squared_sum = f"pow(sum({amount}), 2)"
    return ratio(sum_of_squares, f"greatest({squared_sum}, {sum_of_squares})")
