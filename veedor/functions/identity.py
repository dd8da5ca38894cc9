"""Normalize buyer and supplier identifiers: tax numbers (NIT), personal documents and names."""

import unicodedata
from functools import cache

from veedor.functions.expressions import literal
from veedor.functions.published import cleaned, is_placeholder

# The tax authority's check digit weights for the nine digits of a NIT, from left to right.
CHECK_DIGIT_WEIGHTS = (41, 37, 29, 23, 19, 17, 13, 7, 3)
UNKNOWN_DOCUMENT_TYPE = "SIN_TIPO"


def digits(text: str) -> str:
    """Remove all characters except the digits 0-9."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def significant_digits(text: str) -> str:
    """Extract a document or phone number's digits; null for placeholders with no non-zero digit."""
    return f"IF({text} RLIKE '[1-9]', {digits(text)}, NULL)"


def check_digit(number: str) -> str:
    """Compute the check digit for the first nine digits of a number.

    Looping over the weights benchmarks faster than nine unrolled terms, whose generated code is
    slow to compile even though few rows reach it.
    """
    weights = ", ".join(map(str, CHECK_DIGIT_WEIGHTS))
    base_digits = f"split(substr({number}, 1, 9), '')"
    products = (
        f"zip_with({base_digits}, array({weights}), (a, b) -> try_cast(a AS INT) * b)"
    )
    digit_lookup = ", ".join(
        str(remainder if remainder < 2 else 11 - remainder) for remainder in range(11)
    )
    return f"get(array({digit_lookup}), aggregate({products}, 0, (a, b) -> a + b) % 11)"


def _ends_in_check_digit(number: str) -> str:
    return (
        f"length({number}) = 10 AND endswith({number}, string({check_digit(number)}))"
    )


def _strip_check_digit(number: str) -> str:
    return f"IF({_ends_in_check_digit(number)}, substr({number}, 1, 9), {number})"


def _is_blank(number: str) -> str:
    # Using the number twice in a rule's first condition makes Spark evaluate it once for all branches.
    return f"({number} = '' OR {number} = '0')"


def canonical_nit(text: str) -> str:
    """Normalize a tax number to its digits, dropping the tenth if it is a valid check digit."""
    number = digits(text)
    return f"IF({_is_blank(number)}, NULL, {_strip_check_digit(number)})"


def is_company(document_type: str) -> str:
    """Check whether the document type contains 'NIT', ignoring case."""
    return f"({document_type} RLIKE '(?i)nit')"


def canonical_document(document_type: str, document: str) -> str:
    """Normalize a supplier's document number, returning null if it is unknown.

    The check digit is stripped only from NITs, because one in ten 10-digit personal ids would pass
    validation by chance. Letters in foreign documents are preserved.
    """
    number = digits(document)
    is_nit = is_company(document_type)
    is_formatted_number = rf"{number} <> '' AND {document} NOT RLIKE r'[^0-9.,\s-]'"
    return f"""CASE
        WHEN {_is_blank(number)} AND ({is_nit} OR {is_placeholder(document)}) THEN NULL
        WHEN {is_nit} THEN {_strip_check_digit(number)}
        WHEN {document} = {number} OR {is_formatted_number} THEN {number}
        ELSE trim({document})
    END"""


def supplier_key(document_type: str, document: str) -> str:
    """Build a 'type:number' key, null if unresolved. Numbers are unique only within a type."""
    type_prefix = (
        f"coalesce({cleaned(document_type)}, {literal(UNKNOWN_DOCUMENT_TYPE)})"
    )
    return f"concat({type_prefix}, ':', {canonical_document(document_type, document)})"


@cache
def _build_accent_map() -> dict[str, str]:
    """Map accented uppercase letters to their base letter A-Z using NFD decomposition."""
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0x80, 0x2200)
    }
    return {letter: base for letter, base in bases.items() if "A" <= base <= "Z"}


def folded_name(text: str) -> str:
    """Normalize a name to A-Z and 0-9 so matching ignores case, accents, spaces and punctuation."""
    accent_map = _build_accent_map()
    accented = literal("".join(accent_map))
    unaccented = literal("".join(accent_map.values()))
    return f"regexp_replace(translate(upper({text}), {accented}, {unaccented}), '[^A-Z0-9]+', '')"
