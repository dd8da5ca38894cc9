"""Parsers for raw published text. Malformed input returns null and never raises an error."""

from veedor.functions.expressions import is_in

# Placeholders that publishers use for unknown values.
PLACEHOLDERS = ("", "0", "No Definido", "No Aplica")

_DATE_PATTERN = r"(?!0000)\d{4}([-/])\d\d?\1\d\d?"
_TIME_PATTERN = (
    r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
)
_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?0*\d{1,4})?"
_UNDERFLOW_PATTERN = (
    r"[+-]?(?=\.?\d)(?:0*+\.?0*+[eE][+-]?\d+|\d{0,9000}+(?:\.\d*)?[eE]-0*[1-9]\d{4,})"
)
_NOTICE_UID_PATTERN = r"CO1\.NTC\.[0-9]+"


def matches(text: str, pattern: str) -> str:
    """Check whether the text fully matches the regex, ignoring leading and trailing spaces."""
    return rf"({text} RLIKE r'^ *{pattern} *\z')"


def is_placeholder(text: str) -> str:
    """Check whether the trimmed text is a placeholder for an unknown value (case-sensitive)."""
    return is_in(f"trim({text})", PLACEHOLDERS)


def cleaned(text: str) -> str:
    """Trim the text and replace placeholders with null."""
    return f"IF({is_placeholder(text)}, NULL, trim({text}))"


def as_boolean(text: str) -> str:
    """Parse 'si' and 'no', ignoring case; anything else, including the accented 'Sí', is null."""
    return (
        f"CASE WHEN {matches(text, '(?i)si')} THEN true"
        f" WHEN {matches(text, '(?i)no')} THEN false END"
    )


def as_date(text: str) -> str:
    """Parse a year-first date separated by '-' or '/', optionally followed by a valid time.

    The regex guards the cast, which would otherwise parse '2024' as January 1.
    """
    has_valid_format = matches(text, f"{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN})?")
    return f"IF({has_valid_format}, try_cast(replace({text}, '/', '-') AS DATE), NULL)"


def as_day_first_date(text: str) -> str:
    """Parse a date in dd/mm/yyyy format."""
    has_valid_format = matches(text, r"\d\d/\d\d/(?!0000)\d{4}")
    iso_date = f"array_join(reverse(split(trim({text}), '/')), '-')"
    return f"IF({has_valid_format}, try_cast({iso_date} AS DATE), NULL)"


def as_compact_date(text: str) -> str:
    """Parse a date in strict yyyymmdd format."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return (
        rf"IF({text} RLIKE r'^(?!0000)\d{{8}}\z', try_cast({iso_date} AS DATE), NULL)"
    )


def as_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a number with optional sign, decimal point and exponent, rounding half away from zero.

    The cast fails or hangs on extreme exponents. Values that underflow to 0 are detected by a
    fallback regex, which is evaluated only when normal parsing returns null.
    """
    decimal_type = f"DECIMAL({precision}, {scale})"
    parsed = f"IF({matches(text, _NUMBER_PATTERN)}, try_cast({text} AS {decimal_type}), NULL)"
    return f"coalesce({parsed}, IF({matches(text, _UNDERFLOW_PATTERN)}, CAST(0 AS {decimal_type}), NULL))"


def as_amount(text: str) -> str:
    """Parse an amount in pesos with two decimal places."""
    return as_decimal(text, 24, 2)


def as_integer(text: str) -> str:
    """Parse an integer, including forms like '30.0' and '2.5E1' that a plain cast rejects."""
    return f"try_cast({as_decimal(text, 10, 0)} AS INT)"


def notice_uid(url: str) -> str:
    """Extract the first notice id from a URL, the only join key between contracts and tenders."""
    return f"regexp_substr({url}, r'{_NOTICE_UID_PATTERN}')"


def list_items(text: str) -> str:
    """Split on ';' into trimmed items, dropping placeholders; null input returns an empty array."""
    items = f"split(trim(coalesce({text}, '')), ' *; *')"
    return f"filter({items}, item -> NOT {is_in('item', PLACEHOLDERS)})"
