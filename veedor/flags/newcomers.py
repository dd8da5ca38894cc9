"""Red flags for companies that win large contracts in their first year."""

from datetime import date

from pyspark.sql import DataFrame

from veedor.flags.markets import CONTRACT_MARKET_KEYS, compute_market_p90
from veedor.functions.expressions import literal, named_columns, total
from veedor.functions.identity import is_company
from veedor.functions.procurement import AS_OF, MIN_PLAUSIBLE_DATE, sane
from veedor.functions.published import as_compact_date
from veedor.operators.joins import broadcast_if_fits, lookup_join
from veedor.operators.rows import derive, union_all
from veedor.operators.staging import materialize

# Cleaned columns for company signing dates, followed by all contract columns the flags require.
SIGNATURE_INPUTS = (
    "tipo_documento_contratista",
    "documento_contratista",
    "fecha_de_firma",
)
INPUTS = ("id_contrato", "valor_del_contrato", *SIGNATURE_INPUTS, *CONTRACT_MARKET_KEYS)

NEW_COMPANY_DAYS = 365
EARLIEST_REGISTRATION = date(1900, 1, 1)

_COMPANY_KEY = "documento_contratista"
_IS_IDENTIFIED_COMPANY = (
    f"{is_company('tipo_documento_contratista')} AND {_COMPANY_KEY} IS NOT NULL"
)
_IS_LARGE = f"({sane('valor_del_contrato')} > p90_mercado)"


def get_first_registration_dates(
    raw_registrations: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Return each company's earliest registration date.

    Cancelled registrations are included because companies move between chambers of commerce.
    """
    companies = raw_registrations.filter("clase_identificacion = 'NIT'")
    return (
        derive(
            companies,
            f"nit AS {_COMPANY_KEY}",
            registered=as_compact_date("fecha_matricula"),
        )
        .filter(
            f"registered BETWEEN {literal(EARLIEST_REGISTRATION)} AND {literal(as_of)}"
        )
        .groupBy(_COMPANY_KEY)
        .agg(*named_columns(fecha_constitucion="min(registered)"))
    )


def with_company_age(contracts: DataFrame, registration_dates: DataFrame) -> DataFrame:
    """Add company age at signing and flag first-year contracts above their market's p90 value."""
    is_evaluable = f"{_IS_IDENTIFIED_COMPANY} AND edad_dias IS NOT NULL AND {_IS_LARGE} IS NOT NULL"
    with_registration = lookup_join(contracts, registration_dates, _COMPANY_KEY)
    key_size = f"octet_length(concat_ws('', {', '.join(CONTRACT_MARKET_KEYS)}))"
    market_p90 = broadcast_if_fits(materialize(compute_market_p90(contracts)), key_size)
    return lookup_join(with_registration, market_p90, CONTRACT_MARKET_KEYS).select(
        *with_registration.columns,
        *named_columns(edad_dias="datediff(fecha_de_firma, fecha_constitucion)"),
        "p90_mercado",
        *named_columns(
            rf13_flag=f"IF({is_evaluable}, edad_dias < {NEW_COMPANY_DAYS} AND {_IS_LARGE}, NULL)"
        ),
    )


def flag_young_company_contracts(
    contracts: DataFrame, registration_dates: DataFrame
) -> DataFrame:
    """Return company contracts with the flag and supporting columns from ``with_company_age``."""
    contract_columns = (
        "id_contrato",
        _COMPANY_KEY,
        "fecha_de_firma",
        "valor_del_contrato",
    )
    company_contracts = with_company_age(contracts, registration_dates).filter(
        _IS_IDENTIFIED_COMPANY
    )
    return company_contracts.select(
        *contract_columns, "fecha_constitucion", "edad_dias", "p90_mercado", "rf13_flag"
    )


def find_newcomer_wins(contracts: DataFrame, legacy: DataFrame) -> DataFrame:
    """Find companies that won large contracts within a year of their first on either platform."""
    first_contract_dates = (
        union_all(df.select(*SIGNATURE_INPUTS) for df in (contracts, legacy))
        .filter(
            f"{_IS_IDENTIFIED_COMPANY} AND fecha_de_firma >= {literal(MIN_PLAUSIBLE_DATE)}"
        )
        .groupBy(_COMPANY_KEY)
        .agg(*named_columns(primer_contrato="min(fecha_de_firma)"))
    )
    with_p90 = lookup_join(
        contracts.filter(_IS_IDENTIFIED_COMPANY),
        compute_market_p90(contracts),
        CONTRACT_MARKET_KEYS,
    )
    days_since_first = "datediff(fecha_de_firma, primer_contrato)"
    return (
        lookup_join(
            with_p90.filter(_IS_LARGE), first_contract_dates, _COMPANY_KEY, "inner"
        )
        .filter(f"{days_since_first} >= 0 AND {days_since_first} < {NEW_COMPANY_DAYS}")
        .groupBy(_COMPANY_KEY, "primer_contrato")
        .agg(
            *named_columns(
                n_grandes="count(*)",
                valor_grandes=total("valor_del_contrato"),
                dias_al_primero=f"min({days_since_first})",
            )
        )
    )
