"""Buyer and supplier master tables, one row per key. Keys are never merged by name similarity.

Rows are pre-aggregated by key and name variant. All later steps are aggregations, so the cost of
a skewed key, such as a buyer with a third of all contracts, depends only on its variant count.
"""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns, total
from veedor.functions.procurement import sane
from veedor.operators.grouping import aggregate_per_key
from veedor.operators.joins import broadcast_if_fits
from veedor.operators.rows import unpivot_expr, union_all

# Clean input columns required by each master table.
SUPPLIER_INPUTS = (
    "contratista_key",
    "tipo_documento_contratista",
    "documento_contratista",
    "nombre_contratista",
    "nit_entidad",
    "fecha_de_firma",
    "valor_del_contrato",
)
BUYER_CONTRACT_INPUTS = (
    "nit_entidad",
    "nombre_entidad",
    "departamento",
    "orden",
    "sector",
    "fecha_de_firma",
    "valor_del_contrato",
)
BUYER_TENDER_INPUTS = (
    "nit_entidad",
    "entidad",
    "departamento_entidad",
    "ordenentidad",
    "fecha_de_publicacion",
)


def _mode_expr(condition: str = "true", tiebreaker: str = "0") -> str:
    """Build SQL for the most frequent value, breaking ties by lowest ``tiebreaker``, then value."""
    sort_key = f"struct(-votes, {tiebreaker}, choice)"
    return f"(min({sort_key}) FILTER (WHERE {condition} AND choice IS NOT NULL)).choice"


def _name_aggregates(condition: str = "true") -> dict[str, str]:
    """Build SQL for the canonical name (most recent on ties) and all variants by frequency."""
    variants_expr = f"collect_list(struct(-votes, choice)) FILTER (WHERE {condition} AND choice IS NOT NULL)"
    return {
        "nombre_canonico": _mode_expr(
            condition, "last_seen IS NULL, -unix_date(last_seen)"
        ),
        "nombres_vistos": f"IF(size({variants_expr}) > 0, sort_array({variants_expr}).choice, NULL)",
    }


def build_supplier_master(contracts: DataFrame) -> DataFrame:
    """Aggregate stored contracts into one row per resolved supplier: document, names and activity."""
    return aggregate_per_key(
        contracts.select(*SUPPLIER_INPUTS), "contratista_key", _aggregate_suppliers
    )


def _aggregate_suppliers(resolved: DataFrame) -> DataFrame:
    name_variants = resolved.groupBy(
        "contratista_key", *named_columns(choice="nombre_contratista")
    ).agg(
        *named_columns(
            votes="count(*)",
            first_seen="min(fecha_de_firma)",
            last_seen="max(fecha_de_firma)",
            tipo_documento="min(tipo_documento_contratista)",
            documento="min(documento_contratista)",
            amount="sum(valor_del_contrato)",
            sane_amount=f"sum({sane('valor_del_contrato')})",
        )
    )
    suppliers = name_variants.groupBy("contratista_key").agg(
        *named_columns(
            tipo_documento="min(tipo_documento)",
            documento="min(documento)",
            **_name_aggregates(),
            n_contratos="sum(votes)",
            valor_total=total("amount"),
            valor_total_sano=total("sane_amount"),
            primer_contrato="min(first_seen)",
            ultimo_contrato="max(last_seen)",
        )
    )
    buyer_counts = resolved.groupBy("contratista_key").agg(
        *named_columns(n_entidades="count(DISTINCT nit_entidad)")
    )
    return suppliers.join(buyer_counts, "contratista_key", "left").select(
        "tipo_documento",
        "documento",
        "contratista_key",
        "nombre_canonico",
        "nombres_vistos",
        "n_contratos",
        "n_entidades",
        "valor_total",
        "valor_total_sano",
        "primer_contrato",
        "ultimo_contrato",
    )


def build_buyer_master(contracts: DataFrame, tenders: DataFrame) -> DataFrame:
    """Build one row per buyer with its most frequent name, location, government level and sector.

    Every contract and tender counts toward the frequencies.
    """
    buyer_records = union_all(
        [
            contracts.select(
                "nit_entidad",
                "departamento",
                "orden",
                "sector",
                *named_columns(
                    nombre="nombre_entidad",
                    seen="fecha_de_firma",
                    is_contract="true",
                    amount=sane("valor_del_contrato"),
                ),
            ),
            tenders.select(
                "nit_entidad",
                *named_columns(
                    departamento="departamento_entidad",
                    orden="ordenentidad",
                    nombre="entidad",
                    seen="fecha_de_publicacion",
                    is_contract="false",
                ),
            ),
        ]
    ).filter("nit_entidad IS NOT NULL")
    attributes = ("departamento", "orden", "sector")
    unpivot_sql = unpivot_expr(
        {name: name for name in ("nombre", *attributes)}, "ballot", "choice"
    )
    # Pre-aggregate rows with identical attributes before the unpivot multiplies the row count.
    pre_aggregated = buyer_records.groupBy("nit_entidad", "nombre", *attributes).agg(
        *named_columns(
            votes="count(*)",
            last_seen="max(seen)",
            contracts="count_if(is_contract)",
            amount="sum(amount)",
            first_signed="min(IF(is_contract, seen, NULL))",
            last_signed="max(IF(is_contract, seen, NULL))",
        )
    )
    value_counts = (
        pre_aggregated.repartition("nit_entidad")
        .selectExpr("*", unpivot_sql)
        .groupBy("nit_entidad", "ballot", "choice")
        .agg(
            *named_columns(
                votes="sum(votes)",
                last_seen="max(last_seen)",
                contracts="sum(contracts)",
                amount="sum(IF(ballot = 'nombre', amount, NULL))",
                first_signed="min(first_signed)",
                last_signed="max(last_signed)",
            )
        )
    )
    # Each row appears once per attribute, nulls included, so activity totals use just one attribute.
    return value_counts.groupBy("nit_entidad").agg(
        *named_columns(
            **_name_aggregates("ballot = 'nombre'"),
            **{
                attribute: _mode_expr(f"ballot = '{attribute}'")
                for attribute in attributes
            },
            n_contratos="sum(IF(ballot = 'nombre', contracts, 0))",
            n_procesos="sum(IF(ballot = 'nombre', votes - contracts, 0))",
            valor_contratado_sano=total("amount"),
            primer_contrato="min(first_signed)",
            ultimo_contrato="max(last_signed)",
        )
    )


def resolve_buyer_levels(contracts: DataFrame, tenders: DataFrame) -> DataFrame:
    """Compute only the buyer master's ``orden`` column, which defines each buyer's peer group."""
    return (
        contracts.selectExpr("nit_entidad", "orden AS choice")
        .union(tenders.select("nit_entidad", "ordenentidad"))
        .filter("nit_entidad IS NOT NULL")
        .groupBy("nit_entidad", "choice")
        .agg(*named_columns(votes="count(*)"))
        .groupBy("nit_entidad")
        .agg(*named_columns(orden=_mode_expr()))
    )


def find_suppliers_with_name_variants(
    contracts: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the key and canonical name of suppliers whose name differs or is null on any contract."""
    null_name_keys = (
        contracts.filter("nombre_contratista IS NULL")
        .select("contratista_key")
        .distinct()
    )
    single_name_suppliers = suppliers.filter("size(nombres_vistos) = 1")
    return (
        suppliers.filter("size(nombres_vistos) > 1")
        .unionByName(
            single_name_suppliers.join(null_name_keys, "contratista_key", "semi")
        )
        .select("contratista_key", "nombre_canonico")
    )


def _with_canonical_name(
    df: DataFrame, master: DataFrame, join_key: str, **name_exprs: str
) -> DataFrame:
    row_size_expr = f"octet_length(concat_ws('', {join_key}, nombre_canonico))"
    name_lookup = broadcast_if_fits(
        master.select(join_key, "nombre_canonico"), row_size_expr
    )
    return df.join(name_lookup, join_key, "left").select(
        *df.columns, *named_columns(**name_exprs)
    )


def with_buyer_name(df: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add ``nombre_entidad_canonico`` from a stored master table; null for rows without a buyer."""
    name_expr = "nombre_canonico"
    return _with_canonical_name(
        df, buyers, "nit_entidad", nombre_entidad_canonico=name_expr
    )


def with_supplier_name(df: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add ``nombre_contratista_canonico`` from a stored master, null for an unresolved supplier.

    The master's ``respelled_suppliers`` are enough: all others bear that name on every contract.
    """
    join_key = "contratista_key"
    name_expr = f"nvl2({join_key}, coalesce(nombre_canonico, nombre_contratista), NULL)"
    return _with_canonical_name(
        df, suppliers, join_key, nombre_contratista_canonico=name_expr
    )
