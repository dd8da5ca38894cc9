"""Network jobs on a snapshot directory. Those that accept ``root`` write there or to a new store."""

from pyspark.sql import DataFrame, SparkSession

from veedor.core.contracts import CONTRACT_CLEANING
from veedor.core.participants import deduplicate_bids, deduplicate_memberships
from veedor.core.tenders import TENDER_CLEANING
from veedor.functions.procurement import IS_COMPETITIVE
from veedor.network import collusion, consortia, contacts, contracting
from veedor.operators.staging import materialize
from veedor.session import run_concurrently
from veedor.snapshot import Snapshot
from veedor.sources.store import Store


def _bids_and_memberships(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    return deduplicate_bids(snapshot.raw("proponentes")), deduplicate_memberships(
        snapshot.raw("grupos")
    )


def buyer_supplier_edges(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and write the weighted buyer-supplier edge list."""
    contracts = Snapshot(spark, data_dir).contracts(*contracting.EDGE_INPUTS)
    return Store(spark, root).write("network/aristas", contracting.edge_list(contracts))


def centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every buyer and supplier in the contracting network."""
    return contracting.centrality(
        Snapshot(spark, data_dir).contracts(*contracting.PAIR)
    )


def communities(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect buyer-supplier communities and write the modularity to a report."""
    contracts = Snapshot(spark, data_dir).contracts(*contracting.PAIR)
    members, modularity = contracting.communities(contracts)
    Store(spark, root).write_report("communities", {"modularity": modularity})
    return members


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find representatives, phone numbers and email addresses shared by registered suppliers."""
    return contacts.shared_contact_lists(Snapshot(spark, data_dir).raw("proveedores"))


def supplier_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster suppliers connected directly or transitively by shared contacts."""
    clusters = contacts.supplier_clusters(Snapshot(spark, data_dir).raw("proveedores"))
    return Store(spark, root).write("network/clusters", clusters)


def cluster_cobidding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenders with multiple bidders from the same supplier cluster."""
    snapshot = Snapshot(spark, data_dir)
    return collusion.cluster_cobidding(
        deduplicate_bids(snapshot.raw("proponentes")),
        contacts.supplier_clusters(snapshot.raw("proveedores")),
        TENDER_CLEANING.typed(
            snapshot.raw("procesos"), "id_del_proceso", "codigoproveedor", "adjudicado"
        ),
    )


def winner_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bid rotation among related suppliers in each buyer's competitive contracts."""
    snapshot = Snapshot(spark, data_dir)
    raw_contracts = snapshot.raw("contratos").filter(IS_COMPETITIVE)
    contracts = CONTRACT_CLEANING.typed(
        raw_contracts, "modalidad_de_contratacion", *collusion.WIN_COLUMNS
    )
    return collusion.winner_rotation(
        contracts, contacts.supplier_clusters(snapshot.raw("proveedores"))
    )


def partner_cobidding(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return consortium partners that bid against each other, and write their shared tenders."""
    links = materialize(
        consortia.partner_links(*_bids_and_memberships(Snapshot(spark, data_dir)))
    )
    Store(spark, root).write(
        "network/socios_rivales", consortia.rival_partner_tenders(links)
    )
    return consortia.rival_partners(links)


def group_overlap(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return competing consortia that share members; write members' bids against their own group."""
    inputs = _bids_and_memberships(Snapshot(spark, data_dir))
    store = Store(spark, root)
    overlapping_pairs, _ = run_concurrently(
        spark,
        lambda: consortia.overlapping_rivals(*inputs),
        lambda: store.write(
            "network/grupo_y_miembro", consortia.bids_against_own_group(*inputs)
        ),
    )
    return overlapping_pairs


def group_contract_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's consortium contract share and most frequent consortium member."""
    snapshot = Snapshot(spark, data_dir)
    contracts = snapshot.contracts("nit_entidad", "codigo_proveedor", "es_grupo")
    return consortia.consortium_contract_rate(
        contracts, deduplicate_memberships(snapshot.raw("grupos"))
    )


def paths_to_sanctioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances to the nearest supplier with a sanctioned owner or representative."""
    snapshot = Snapshot(spark, data_dir)
    return contacts.distances_to_sanctioned(
        snapshot.raw("proveedores"),
        deduplicate_memberships(snapshot.raw("grupos")),
        snapshot.raw("sanciones"),
    )
