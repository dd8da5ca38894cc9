"""Measure join coverage and consistency across sources before any flag relies on them."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from veedor.core.contracts import CONTRACT_CLEANING
from veedor.core.tenders import TENDER_CLEANING
from veedor.functions.expressions import literal, named_columns, ratio
from veedor.functions.identity import canonical_nit, is_company
from veedor.functions.published import as_boolean
from veedor.operators.joins import lookup_join
from veedor.operators.rows import derive, union_all
from veedor.sources.literals import create_local_dataframe

JoinKeyPairs = Mapping[str, tuple[DataFrame, DataFrame]]


def build_join_key_pairs(read_raw: Callable[[str], DataFrame]) -> JoinKeyPairs:
    """Return the (foreign keys, referenced keys) pair for each join that the flags rely on.

    ``read_raw`` returns a raw dataset by name.
    """
    contracts, tenders, bids, consortia, supplier_registry = map(
        read_raw, ("contratos", "procesos", "proponentes", "grupos", "proveedores")
    )
    company_contracts = contracts.filter(is_company("tipodocproveedor"))
    return {
        "contrato_proceso": (
            CONTRACT_CLEANING.typed(contracts, "notice_uid"),
            TENDER_CLEANING.typed(tenders, "notice_uid"),
        ),
        "proponente_proceso": (
            bids.select("id_procedimiento"),
            tenders.select("id_del_proceso"),
        ),
        "proponente_registro": (
            bids.select("codigo_proveedor"),
            supplier_registry.select("codigo"),
        ),
        "contrato_grupo": (
            contracts.filter(as_boolean("es_grupo")).select("codigo_proveedor"),
            consortia.select("codigo_grupo"),
        ),
        "miembro_contratista": (
            derive(consortia, nit=canonical_nit("nit_participante")),
            CONTRACT_CLEANING.typed(contracts, "documento_contratista"),
        ),
        "contratista_matricula": (
            CONTRACT_CLEANING.typed(company_contracts, "documento_contratista"),
            read_raw("matriculas").filter("clase_identificacion = 'NIT'").select("nit"),
        ),
    }


def compute_join_coverage(key_pairs: JoinKeyPairs) -> DataFrame:
    """Return the distinct foreign key count, matched count and match rate for each join.

    All pairs share one aggregation instead of one join each, so keys are deduplicated early.
    """
    keys = union_all(
        side.toDF("key").selectExpr(
            "key", f"{literal(name)} AS enlace", f"{index == 0} AS seeks"
        )
        for name, sides in key_pairs.items()
        for index, side in enumerate(sides)
    )
    key_presence = (
        keys.filter("key IS NOT NULL")
        .groupBy("enlace", "key")
        .agg(*named_columns(sought="bool_or(seeks)", offered="bool_or(NOT seeks)"))
    )
    join_names = create_local_dataframe(
        keys.sparkSession, zip(key_pairs), "enlace STRING"
    )
    key_count = "count_if(sought)"
    matched_count = "count_if(sought AND offered)"
    return (
        union_all([key_presence, join_names])
        .groupBy("enlace")
        .agg(
            *named_columns(
                n_llaves=key_count,
                n_halladas=matched_count,
                cobertura=ratio(matched_count, key_count),
            )
        )
    )


def reconcile_bidder_counts(tenders: DataFrame, bids: DataFrame) -> DataFrame:
    """Compare awarded tenders' declared bidder counts with distinct bids, per procedure type."""
    bid_counts = bids.groupBy(*named_columns(id_del_proceso="id_procedimiento")).agg(
        *named_columns(listed="count(*)")
    )
    awarded_tenders = tenders.filter(
        "adjudicado AND proveedores_unicos_con IS NOT NULL"
    )
    declared_count = "nvl2(listed, proveedores_unicos_con, NULL)"
    correlation = ratio(
        f"covar_pop({declared_count}, listed)",
        f"sqrt(var_pop({declared_count}) * var_pop(listed))",
    )
    has_variance = (
        f"min(listed) < max(listed) AND min({declared_count}) < max({declared_count})"
    )
    return (
        lookup_join(awarded_tenders, bid_counts, "id_del_proceso")
        .groupBy("modalidad_de_contratacion")
        .agg(
            *named_columns(
                n_procesos="count(*)",
                n_cubiertos="count(listed)",
                n_iguales="count_if(listed = proveedores_unicos_con)",
                n_mayores="count_if(listed > proveedores_unicos_con)",
                correlacion=f"IF({has_variance}, {correlation}, NULL)",
            )
        )
    )
