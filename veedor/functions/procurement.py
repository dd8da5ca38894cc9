"""Public procurement rules: procedure types, amount and date validation, and contract additions."""

from datetime import date

from veedor.functions.expressions import literal, is_in, ratio
from veedor.functions.published import is_placeholder

SMALL_PURCHASE = "Mínima cuantía"

# Competitive procedure types, spelled as in the source data.
COMPETITIVE_MODALITIES = (
    "Licitación pública",
    "Licitación pública Obra Publica",
    "Licitación Pública Acuerdo Marco de Precios",
    "Selección Abreviada de Menor Cuantía",
    "Seleccion Abreviada Menor Cuantia Sin Manifestacion Interes",
    "Selección abreviada subasta inversa",
    "Concurso de méritos abierto",
    "Concurso de méritos con precalificación",
    SMALL_PURCHASE,
)

# Procedure types in which the buyer selects the supplier directly.
DIRECT_MODALITIES = ("Contratación directa", "Contratación Directa (con ofertas)")

# Contract type for which direct awards are legal and routine.
SERVICES = "Prestación de servicios"

# Amounts above this cap, in pesos, are treated as data entry errors.
AMOUNT_CAP = 500_000_000_000

# Snapshot date used to validate dates, and the bounds of the plausible date range.
AS_OF = date(2026, 7, 1)
MIN_PLAUSIBLE_DATE = date(1990, 1, 1)
MAX_YEARS_AHEAD = 20

# Fraction of the initial value that an addition must exceed for each grade; the legal cap is 50%.
ADDITION_GRADES = {"irregular": "0.5", "fuerte": "0.45", "suave": "0.2"}

IS_COMPETITIVE = is_in("modalidad_de_contratacion", COMPETITIVE_MODALITIES)
IS_DIRECT = is_in("modalidad_de_contratacion", DIRECT_MODALITIES)


def is_atypical(amount: str) -> str:
    """Check whether the amount exceeds ``AMOUNT_CAP``; false if it is null."""
    return f"coalesce({amount} > {AMOUNT_CAP}, false)"


def sane(amount: str) -> str:
    """Null out amounts above ``AMOUNT_CAP``, so sums skip them but their rows are still counted."""
    return f"IF({amount} <= {AMOUNT_CAP}, {amount}, NULL)"


def is_priced(amount: str) -> str:
    """Check whether the amount is positive and within the cap; publishers use 0 for 'not reported'."""
    return f"({amount} > 0 AND {amount} <= {AMOUNT_CAP})"


def drew_one_bid(bidder_count: str, response_count: str) -> str:
    """Check whether the bidder or response count is 1, using null-safe equality."""
    return f"({bidder_count} <=> 1 OR {response_count} <=> 1)"


def is_market(category: str, department: str) -> str:
    """Check whether the product category and department are both known."""
    return f"(NOT {is_placeholder(category)} AND NOT {is_placeholder(department)})"


def latest_plausible_day(as_of: date) -> str:
    """Return the latest plausible date, ``MAX_YEARS_AHEAD`` years after ``as_of``."""
    return f"add_months({literal(as_of)}, {12 * MAX_YEARS_AHEAD})"


def plausible(date_expr: str, as_of: date = AS_OF) -> str:
    """Null out dates outside the plausible range."""
    in_range = f"{date_expr} >= {literal(MIN_PLAUSIBLE_DATE)} AND {date_expr} <= {latest_plausible_day(as_of)}"
    return f"IF({in_range}, {date_expr}, NULL)"


def working_days(start_date: str, end_date: str) -> str:
    """Count weekdays in (start_date, end_date]; zero or negative if the dates are reversed."""

    def count_weekdays_since_epoch(date_expr: str) -> str:
        return f"(floor(datediff({date_expr}, DATE '1970-01-05') / 7) * 5 + least(weekday({date_expr}), 4))"

    return f"({count_weekdays_since_epoch(end_date)} - {count_weekdays_since_epoch(start_date)})"


def addition_fraction(added: str, initial: str) -> str:
    """Divide the added value by the initial amount; null unless that amount passes ``is_priced``."""
    return f"IF({is_priced(initial)}, {ratio(added, initial)}, NULL)"


def addition_grade(added: str, initial: str) -> str:
    """Grade the ``addition_fraction``, comparing exact amounts to avoid floating-point error."""
    when_clauses = " ".join(
        f"WHEN {added} > {threshold} * {initial} THEN {literal(grade)}"
        for grade, threshold in ADDITION_GRADES.items()
    )
    is_gradable = f"{is_priced(initial)} AND {added} IS NOT NULL"
    return f"IF({is_gradable}, CASE {when_clauses} ELSE 'ninguno' END, NULL)"
