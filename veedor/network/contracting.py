"""Build and analyze the bipartite graph of buyers and suppliers linked by contracts."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns, total
from veedor.functions.procurement import IS_DIRECT, sane
from veedor.operators.communities import bipartite_communities
from veedor.operators.pagerank import bipartite_pagerank

PAIR = ("nit_entidad", "contratista_key")
EDGE_INPUTS = (
    *PAIR,
    "modalidad_de_contratacion",
    "fecha_de_firma",
    "valor_del_contrato",
)

_NODE = ("IF(is_left, 'entidad', 'contratista') AS tipo", "node AS nodo")


def edge_list(contracts: DataFrame) -> DataFrame:
    """Aggregate contract counts, value and date range per buyer and resolved supplier."""
    return (
        contracts.dropna(subset=PAIR)
        .groupBy(*PAIR)
        .agg(
            *named_columns(
                n_contratos="count(*)",
                n_directos=f"count_if({IS_DIRECT})",
                valor_sano=total(sane("valor_del_contrato")),
                primer_contrato="min(fecha_de_firma)",
                ultimo_contrato="max(fecha_de_firma)",
            )
        )
    )


def _contract_count_edges(contracts: DataFrame) -> DataFrame:
    return contracts.dropna(subset=PAIR).groupBy(*PAIR).count()


def centrality(contracts: DataFrame) -> DataFrame:
    """Compute the degree and PageRank of each buyer and supplier."""
    ranked = bipartite_pagerank(_contract_count_edges(contracts))
    return ranked.selectExpr(*_NODE, "degree AS grado", "score AS centralidad")


def communities(contracts: DataFrame) -> tuple[DataFrame, float]:
    """Return each node's community, labeled by its smallest buyer ID, and the final modularity."""
    result = bipartite_communities(_contract_count_edges(contracts))
    return (
        result.members.selectExpr(*_NODE, "community AS comunidad"),
        result.modularity,
    )
