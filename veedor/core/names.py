"""Name-based record linkage for records without a usable ID document.

Names are less reliable than tax IDs, so these matches are kept in a separate layer for manual
review and never modify keys in the clean layer.
"""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.functions.identity import folded_name
from veedor.functions.published import cleaned
from veedor.operators.joins import lookup_join
from veedor.operators.rows import derive
from veedor.operators.similarity import similar_texts

MIN_SIMILARITY = 0.8

# Clean columns used to map names to IDs.
CONTRACT_INPUTS = (
    "nombre_entidad",
    "nit_entidad",
    "nombre_contratista",
    "documento_contratista",
)
TENDER_INPUTS = ("entidad", "nit_entidad")

# Minimum fraction of a name's records that must share an ID for the name to resolve to it.
MIN_AGREEMENT = 0.8


def suggest_supplier_matches(
    contracts: DataFrame,
    raw_registry: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Fuzzy-match unresolved supplier names against the registry and return candidate codes."""
    unresolved = (
        contracts.filter("NOT contratista_resuelto")
        .select("nombre_contratista")
        .distinct()
    )
    query_names = derive(
        unresolved, "nombre_contratista", left_text=folded_name("nombre_contratista")
    )
    registry_names = derive(raw_registry, "codigo", right_text=folded_name("nombre"))
    similar_pairs = similar_texts(
        query_names.select("left_text"),
        registry_names.select("right_text"),
        min_similarity,
    )
    return (
        lookup_join(
            registry_names,
            similar_pairs.join(query_names, "left_text"),
            "right_text",
            "inner",
        )
        .groupBy("nombre_contratista", "codigo")
        .agg(*named_columns(similitud="max(similarity)"))
    )


def _link_by_name(
    df: DataFrame,
    name_column: str,
    reference_df: DataFrame,
    key_column: str,
    agreement_column: str,
) -> DataFrame:
    """Add ``key_column`` by looking up ``name_column`` in the reference (name, key) pairs."""
    pair_counts = (
        reference_df.toDF("name", "key").dropna().groupBy("name", "key").count()
    )
    key_lookup = (
        derive(pair_counts, "key", "count", folded=folded_name(cleaned("name")))
        .filter("folded <> ''")
        .groupBy("folded", "key")
        .agg(*named_columns(uses="sum(count)"))
        .groupBy("folded")
        .agg(
            *named_columns(
                commonest="min(struct(-uses, key)).key", share="max(uses) / sum(uses)"
            )
        )
        .select(
            "folded",
            *named_columns(
                **{
                    key_column: f"IF(share >= {MIN_AGREEMENT}, commonest, NULL)",
                    agreement_column: "share",
                }
            ),
        )
    )
    return lookup_join(
        derive(df, "*", folded=folded_name(name_column)), key_lookup, "folded"
    ).drop("folded")


def link_orders(
    orders: DataFrame, contracts: DataFrame, tenders: DataFrame
) -> DataFrame:
    """Resolve the ``entidad`` and ``proveedor`` names on online store orders to IDs.

    Matching ignores case, accents and punctuation. All orders are kept. For each party,
    ``acuerdo`` is the fraction of records with that name that have its most frequent ID. It is
    null for unknown names and low for ambiguous names, which are left unlinked.
    """
    buyers = contracts.select("nombre_entidad", "nit_entidad").union(
        tenders.select("entidad", "nit_entidad")
    )
    suppliers = contracts.select("nombre_contratista", "documento_contratista")
    orders_with_buyer = _link_by_name(
        orders, "entidad", buyers, "nit_entidad", "acuerdo_entidad"
    )
    return _link_by_name(
        orders_with_buyer,
        "proveedor",
        suppliers,
        "documento_contratista",
        "acuerdo_proveedor",
    )
