"""Build one profile per supplier from contracts, bids, consortia and sanctions."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.functions.published import is_placeholder
from veedor.network.contracting import edge_list
from veedor.operators.joins import broadcast_if_fits
from veedor.operators.rows import union_all
from veedor.operators.staging import materialize
from veedor.plans import metrics, transform
from veedor.sources.store import Store

_SUPPLIER_KEY = "contratista_key"
_TENDER_KEY = "id_procedimiento"


def _build_supplier_bids(
    supplier_codes: DataFrame, bids: DataFrame, tenders: DataFrame
) -> DataFrame:
    """Return one row per supplier and tender it bid on, even if its bid and award codes differ."""
    code_column = "codigo_proveedor"
    # Filter up front: the join would infer this filter on one branch only, shuffling bids twice.
    bids = bids.filter(f"{code_column} IS NOT NULL")
    bid_stats = bids.groupBy(_TENDER_KEY).agg(
        *named_columns(codigo_proveedor=f"min({code_column})", alone="count(*) = 1")
    )
    awards = tenders.filter("adjudicado").select(
        *named_columns(
            id_procedimiento="id_del_proceso",
            codigo_proveedor="codigoproveedor",
            won="true",
        )
    )
    return (
        union_all(
            [
                bids.select("*", *named_columns(offered="true")),
                bid_stats.filter("alone"),
                awards,
            ]
        )
        .join(supplier_codes, code_column)
        .groupBy(_SUPPLIER_KEY, _TENDER_KEY)
        .agg(
            *named_columns(
                offered="bool_or(offered)", won="bool_or(won)", alone="bool_or(alone)"
            )
        )
        .filter("offered")
    )


def _filter_signed_under_sanction(
    contracts: DataFrame, sanctioned_parties: DataFrame
) -> DataFrame:
    join_keys = ["id_contrato", "fecha_de_firma"]
    active_sanctions = sanctioned_parties.filter(
        "vigente AND rol IN ('contratista', 'representante')"
    )
    sanctioned_keys = materialize(active_sanctions.select(*join_keys))
    return contracts.join(
        broadcast_if_fits(sanctioned_keys, "octet_length(id_contrato)"),
        join_keys,
        "semi",
    )


def build_supplier_profiles(
    clean_store: Store,
    metrics_store: Store,
    bids: DataFrame,
    memberships: DataFrame,
    sanctioned_parties: DataFrame,
) -> DataFrame:
    """Return each supplier in the master table with its main buyer and counts from other sources.

    Bids and consortia are matched to a supplier by the platform codes on its contracts. A code
    shared by several suppliers counts for each of them. A contract counts as sanctioned if the
    supplier or its representative had an active sanction on the signing date.
    """
    contracts = clean_store.read(transform.CONTRACTS).filter(
        f"{_SUPPLIER_KEY} IS NOT NULL"
    )
    contracts_with_code = contracts.filter(f"NOT {is_placeholder('codigo_proveedor')}")
    supplier_codes = materialize(
        contracts_with_code.select(_SUPPLIER_KEY, "codigo_proveedor").distinct()
    )
    consortia = memberships.join(
        supplier_codes.toDF(_SUPPLIER_KEY, "codigo_participante"), "codigo_participante"
    )
    dominant_shares = metrics_store.read(metrics.SUPPLIER_SHARES).filter("rf05_flag")
    master_columns = ("nombre_canonico", "n_contratos", "valor_total_sano")
    source_dfs = [
        clean_store.read(transform.SUPPLIERS_TABLE).select(
            _SUPPLIER_KEY, *master_columns
        ),
        edge_list(contracts).select(_SUPPLIER_KEY, "nit_entidad", "valor_sano"),
        dominant_shares.select(
            _SUPPLIER_KEY, *named_columns(dominated_buyer="nit_entidad")
        ).distinct(),
        _build_supplier_bids(supplier_codes, bids, clean_store.read(transform.TENDERS)),
        consortia.select(_SUPPLIER_KEY, "codigo_grupo").distinct(),
        _filter_signed_under_sanction(contracts, sanctioned_parties).select(
            _SUPPLIER_KEY, *named_columns(barred="true")
        ),
    ]
    top_buyer_expr = "min(struct(valor_sano IS NULL, -valor_sano, nit_entidad))"
    aggregations = named_columns(
        **{name: f"max({name})" for name in master_columns},
        entidad_principal=f"({top_buyer_expr} FILTER (WHERE nit_entidad IS NOT NULL)).nit_entidad",
        n_entidades_dominadas="count(dominated_buyer)",
        n_ofertas="count_if(offered)",
        n_ganadas="count_if(won)",
        n_sin_rival="count_if(won AND alone)",
        n_grupos="count(codigo_grupo)",
        n_con_sancion="count_if(barred)",
    )
    return union_all(source_dfs).groupBy(_SUPPLIER_KEY).agg(*aggregations)
