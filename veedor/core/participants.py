"""Tender bidders and consortium members."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns, ratio
from veedor.functions.identity import canonical_nit
from veedor.functions.published import as_amount
from veedor.operators.joins import lookup_join, mark_present
from veedor.operators.rows import derive, union_all

BID_KEYS = ("id_procedimiento", "codigo_proveedor")

# Declared percentages are valid if they sum to 100 within this tolerance.
PERCENT_TOLERANCE = 1


def deduplicate_bids(raw_bids: DataFrame) -> DataFrame:
    """Return distinct, non-null (tender, bidder code) pairs."""
    return raw_bids.select(*BID_KEYS).dropna().distinct()


def build_bidder_list(
    raw_bids: DataFrame,
    raw_registry: DataFrame,
    raw_consortia: DataFrame,
    raw_tenders: DataFrame,
) -> DataFrame:
    """Build one row per tender and bidder, preferring the registry's tax ID over the bid's."""
    bids = (
        derive(raw_bids, *BID_KEYS, nit=canonical_nit("nit_proveedor"))
        .groupBy(*BID_KEYS)
        .agg(*named_columns(offered="min(nit)"))
    )
    registry = derive(raw_registry, codigo_proveedor="codigo", nit=canonical_nit("nit"))
    consortia = raw_consortia.selectExpr(
        "codigo_grupo AS codigo_proveedor", "true AS is_group"
    )
    suppliers = (
        union_all([registry, consortia])
        .groupBy("codigo_proveedor")
        .agg(*named_columns(registered="min(nit)", is_group="bool_or(is_group)"))
    )
    # Use a sort-merge join: the registry grows with the bids and is much larger in memory than on disk.
    bidders = lookup_join(bids, suppliers.hint("merge"), "codigo_proveedor").select(
        *BID_KEYS,
        *named_columns(
            nit="coalesce(registered, offered)",
            nit_origen="nvl2(registered, 'registro', nvl2(offered, 'oferta', NULL))",
            es_grupo="is_group IS TRUE",
        ),
    )
    tender_ids = raw_tenders.selectExpr("id_del_proceso AS id_procedimiento")
    return mark_present(bidders, tender_ids, "en_procesos")


def deduplicate_memberships(raw_consortia: DataFrame) -> DataFrame:
    """Return distinct, non-null (consortium, member code) pairs."""
    return (
        raw_consortia.select("codigo_grupo", "codigo_participante").dropna().distinct()
    )


def compute_member_weights(raw_consortia: DataFrame) -> DataFrame:
    """Return one row per consortium and member, with weights that sum to 1 per consortium.

    Use the declared percentages if they are all valid; otherwise fall back to equal weights.
    """
    member_keys = ("codigo_grupo", "codigo_participante")
    members = (
        derive(
            raw_consortia.dropna(subset=member_keys),
            *member_keys,
            nit=canonical_nit("nit_participante"),
            participacion=as_amount("participacion"),
        )
        .groupBy(*member_keys)
        .agg(*named_columns(nit="min(nit)", participacion="max(participacion)"))
    )
    all_shares_valid = "count_if(participacion >= 0) = count(*)"
    consortia = members.groupBy("codigo_grupo").agg(
        *named_columns(
            n_miembros="count(*)",
            declarada=f"{all_shares_valid} AND abs(sum(participacion) - 100) <= {PERCENT_TOLERANCE}",
            declared_total="sum(participacion)",
        )
    )
    weight_expr = (
        f"IF(declarada, {ratio('participacion', 'declared_total')}, 1 / n_miembros)"
    )
    weighted = lookup_join(members, consortia, "codigo_grupo").select(
        "*", *named_columns(peso=weight_expr)
    )
    return weighted.drop("declared_total")


def find_invalid_consortia(raw_consortia: DataFrame, members: DataFrame) -> DataFrame:
    """Return consortia with no members or whose invalid percentages were replaced by equal weights."""
    share_validity = members.select("codigo_grupo", "declarada").distinct()
    return (
        lookup_join(
            raw_consortia.select("codigo_grupo").distinct(),
            share_validity,
            "codigo_grupo",
        )
        .filter("declarada IS NOT TRUE")
        .select(
            "codigo_grupo",
            *named_columns(
                motivo="nvl2(declarada, 'participacion_inservible', 'sin_miembros')"
            ),
        )
    )
