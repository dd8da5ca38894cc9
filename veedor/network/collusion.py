"""Detect co-bidding and bid rotation among related suppliers."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns, ratio
from veedor.functions.procurement import IS_COMPETITIVE
from veedor.operators.joins import lookup_join, mark_present
from veedor.operators.ordering import assign_range_blocks, over

WIN_COLUMNS = ("nit_entidad", "fecha_de_firma", "id_contrato", "codigo_proveedor")


def _join_supplier_clusters(df: DataFrame, clusters: DataFrame) -> DataFrame:
    related_suppliers = clusters.filter("n_proveedores > 1")
    cluster_lookup = related_suppliers.selectExpr(
        "codigo AS codigo_proveedor", "cluster_id"
    )
    return lookup_join(df, cluster_lookup, "codigo_proveedor", "inner")


def cluster_cobidding(
    bids: DataFrame, clusters: DataFrame, tenders: DataFrame
) -> DataFrame:
    """Find tenders with multiple bidders from one cluster; flag whether it was unopposed or won."""
    winners = tenders.filter("adjudicado").selectExpr(
        "id_del_proceso AS id_procedimiento", "codigoproveedor AS codigo_proveedor"
    )
    cobids = (
        mark_present(_join_supplier_clusters(bids, clusters), winners, "won")
        .groupBy("id_procedimiento", "cluster_id")
        .agg(*named_columns(n_del_cluster="count(*)", gano="bool_or(won)"))
        .filter("n_del_cluster > 1")
    )
    bidder_counts = bids.groupBy("id_procedimiento").agg(
        *named_columns(n_proponentes="count(*)")
    )
    return lookup_join(cobids, bidder_counts, "id_procedimiento").selectExpr(
        "* EXCEPT (gano)", "n_del_cluster = n_proponentes AS sin_rivales", "gano"
    )


def winner_rotation(contracts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Measure how often consecutive competitive awards change winner, per buyer and cluster.

    To handle skew, changes are counted within range blocks and then across block boundaries, so
    no single task has to sort all the awards of a high-volume buyer.
    """
    group_keys = ["nit_entidad", "cluster_id"]
    sort_columns = WIN_COLUMNS[1:]
    competitive = contracts.filter(IS_COMPETITIVE).select(*WIN_COLUMNS).dropna()
    wins = assign_range_blocks(
        _join_supplier_clusters(competitive, clusters).distinct(),
        *group_keys,
        *sort_columns,
    )
    block_keys = [*group_keys, "block"]
    order_by = ", ".join(sort_columns)
    change_counts = (
        wins.select(
            "*",
            *named_columns(
                earlier=f"lag(codigo_proveedor) {over(block_keys, order_by)}"
            ),
        )
        .groupBy(*block_keys)
        .agg(
            *named_columns(
                wins="count(*)",
                inside="count_if(earlier <> codigo_proveedor)",
                opener=f"min(struct({order_by})).codigo_proveedor",
                closer=f"max(struct({order_by})).codigo_proveedor",
            )
        )
        .select(
            "*",
            *named_columns(
                at_the_seam=f"opener <> lag(closer) {over(group_keys, 'block')}"
            ),
        )
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                n_contratos="sum(wins)", n_cambios="sum(inside) + count_if(at_the_seam)"
            )
        )
        .filter("n_cambios > 0")
    )
    winner_counts = wins.groupBy(*group_keys).agg(
        *named_columns(n_ganadores="count(DISTINCT codigo_proveedor)")
    )
    return change_counts.join(winner_counts, group_keys).select(
        *group_keys,
        "n_contratos",
        "n_ganadores",
        "n_cambios",
        *named_columns(tasa_rotacion=ratio("n_cambios", "n_contratos - 1")),
    )
