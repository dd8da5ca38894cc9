"""Consortium indicators: overlapping membership, co-bidding and recurring members per buyer."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns, ratio
from veedor.operators.joins import lookup_join
from veedor.operators.pairs import doubly_linked_pairs, find_shared_links


def _select_bidder_tenders(bids: DataFrame) -> DataFrame:
    return bids.select("codigo_proveedor", "id_procedimiento")


def _count_links_per_pair(links: DataFrame, count_column: str) -> DataFrame:
    counts = {
        count_column: "count_if(NOT is_first)",
        "n_procesos": "count_if(is_first)",
    }
    return links.groupBy("a", "b").agg(*named_columns(**counts))


def partner_links(bids: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the tenders and consortia shared by partners that also bid against each other."""
    by_member = memberships.select("codigo_participante", "codigo_grupo")
    return doubly_linked_pairs(_select_bidder_tenders(bids), by_member)


def rival_partners(links: DataFrame) -> DataFrame:
    """Count the shared consortia and tenders for each pair in ``partner_links``."""
    return _count_links_per_pair(links, "n_grupos").withColumnsRenamed(
        {"a": "codigo_a", "b": "codigo_b"}
    )


def rival_partner_tenders(links: DataFrame) -> DataFrame:
    """Return the shared tenders for each pair in ``partner_links``."""
    tenders = links.filter("is_first")
    return tenders.selectExpr(
        "a AS codigo_a", "b AS codigo_b", "link AS id_procedimiento"
    )


def overlapping_rivals(bids: DataFrame, memberships: DataFrame) -> DataFrame:
    """Find pairs of consortia that share members and bid in the same tender."""
    by_group = memberships.select("codigo_grupo", "codigo_participante")
    pairs = _count_links_per_pair(
        doubly_linked_pairs(_select_bidder_tenders(bids), by_group),
        "n_miembros_comunes",
    )
    sizes = memberships.groupBy("codigo_grupo").count()
    with_sizes = lookup_join(
        lookup_join(pairs, sizes.toDF("a", "of_a"), "a"), sizes.toDF("b", "of_b"), "b"
    )
    return with_sizes.selectExpr(
        "a AS grupo_a",
        "b AS grupo_b",
        "n_miembros_comunes",
        "n_miembros_comunes / (of_a + of_b - n_miembros_comunes) AS solapamiento",
        "n_procesos",
    )


def bids_against_own_group(bids: DataFrame, memberships: DataFrame) -> DataFrame:
    """Find tenders in which a consortium and one of its own members both bid."""
    pair_keys = ("codigo_grupo", "codigo_participante")
    shared_tenders = find_shared_links(
        memberships.select(*pair_keys), _select_bidder_tenders(bids)
    )
    return shared_tenders.toDF(*pair_keys, "id_procedimiento")


def consortium_contract_rate(contracts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each buyer's consortium contract share and the member in the most of its consortia."""
    by_group = (
        contracts.filter("nit_entidad IS NOT NULL")
        .groupBy(
            "nit_entidad",
            *named_columns(codigo_grupo="IF(es_grupo, codigo_proveedor, NULL)")
        )
        .agg(*named_columns(signed="count(*)", with_group="count_if(es_grupo)"))
    )
    rates = by_group.groupBy("nit_entidad").agg(
        *named_columns(
            n_contratos="sum(signed)",
            n_a_grupos="sum(with_group)",
            tasa_grupos=ratio("sum(with_group)", "sum(signed)"),
            n_grupos="count(codigo_grupo)",
        )
    )
    top_members = (
        lookup_join(by_group, memberships, "codigo_grupo", "inner")
        .groupBy("nit_entidad", "codigo_participante")
        .agg(*named_columns(seats="count(*)"))
        .groupBy("nit_entidad")
        .agg(
            *named_columns(
                miembro_recurrente="min(struct(-seats, codigo_participante)).codigo_participante",
                n_grupos_del_miembro="max(seats)",
            )
        )
    )
    return rates.join(top_members, "nit_entidad", "left").fillna(
        0, "n_grupos_del_miembro"
    )
