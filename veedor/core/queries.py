"""Entry points that build each clean layer table independently from a snapshot directory.

Functions that accept ``root`` write their table there (or to a new store if it is omitted) and
return the stored table.
"""

from pyspark.sql import DataFrame, SparkSession

from veedor.core import audit, masters, names, participants
from veedor.core.contracts import CONTRACT_CLEANING, build_contract_table
from veedor.core.purchase_plans import get_latest_plan_lines
from veedor.core.tenders import TENDER_CLEANING
from veedor.core.versions import upsert_pulls
from veedor.functions.catalog import register_rules
from veedor.operators.staging import staging
from veedor.plans import layers, platforms, transform
from veedor.session import map_concurrently
from veedor.snapshot import Snapshot
from veedor.sources import datasets
from veedor.sources.store import Store


def published_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit date, amount, integer and boolean parsing of raw values; register two rules for SQL."""
    register_rules(spark, "cleaned", "as_boolean")
    return audit.audit_value_parsing(Snapshot(spark, data_dir).raw("contratos"))


def buyer_nits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical form of each raw buyer tax ID and register the NIT rules for SQL."""
    register_rules(spark, "canonical_nit", "check_digit")
    snapshot = Snapshot(spark, data_dir)
    return audit.audit_buyer_nits(snapshot.raw("contratos"), snapshot.raw("procesos"))


def supplier_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw ID document to a supplier and register the document rule for SQL."""
    register_rules(spark, "canonical_document")
    return audit.audit_supplier_resolution(Snapshot(spark, data_dir).raw("contratos"))


def clean_contracts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build deduplicated, typed contracts with canonical buyer and supplier IDs and names."""
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, root)
    with staging() as stage:
        clean_dfs = (
            snapshot.whole_contracts(stage),
            snapshot.tenders(*masters.BUYER_TENDER_INPUTS),
        )
        contracts, tenders = map_concurrently(stage, clean_dfs)
        canonical_names = (
            masters.build_buyer_master(contracts, tenders).select(
                "nit_entidad", "nombre_canonico"
            ),
            masters.build_supplier_master(contracts).select(
                "contratista_key", "nombre_canonico"
            ),
        )
        name_lookups = map_concurrently(stage, canonical_names)
        return store.write(
            transform.CONTRACTS, build_contract_table(contracts, *name_lookups)
        )


def clean_tenders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build deduplicated, typed tenders with canonical buyer IDs and names."""
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, root)
    with staging() as stage:
        clean_dfs = (
            snapshot.contracts(*masters.BUYER_CONTRACT_INPUTS),
            snapshot.whole_tenders(stage),
        )
        contracts, tenders = map_concurrently(stage, clean_dfs)
        buyer_names = masters.build_buyer_master(contracts, tenders).select(
            "nit_entidad", "nombre_canonico"
        )
        return store.write(
            transform.TENDERS, masters.with_buyer_name(tenders, stage(buyer_names))
        )


def buyers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the buyer master table from contracts and tenders."""
    snapshot = Snapshot(spark, data_dir)
    contracts = snapshot.contracts(*masters.BUYER_CONTRACT_INPUTS)
    tenders = snapshot.tenders(*masters.BUYER_TENDER_INPUTS)
    return Store(spark, root).write(
        transform.BUYERS_TABLE, masters.build_buyer_master(contracts, tenders)
    )


def suppliers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the supplier master table."""
    contracts = Snapshot(spark, data_dir).contracts(*masters.SUPPLIER_INPUTS)
    with staging() as stage:
        master = masters.build_supplier_master(stage(contracts))
        return Store(spark, root).write(transform.SUPPLIERS_TABLE, master)


def legacy_contracts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the typed table of signed legacy contracts with canonical buyer and supplier IDs."""
    return Store(spark, root).write(
        "core/legado", Snapshot(spark, data_dir).legacy_contracts()
    )


def unified_contracts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Union both platforms' contracts, flag duplicates, store the matches and register the view."""
    snapshot = Snapshot(spark, data_dir)
    store = layers.target_store(snapshot, root)
    unified = platforms.unify_contracts(
        snapshot, layers.ensure_clean_layer(snapshot, store), store
    )
    party_columns = ("nit_entidad", "contratista_key")
    term_columns = ("fecha_de_firma", "valor_del_contrato")
    return unified.select(
        "fuente", "id_contrato", *party_columns, *term_columns, "duplicado_de"
    )


def bidders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build one row per tender and bidder, with the bidder's tax ID."""
    snapshot = Snapshot(spark, data_dir)
    sources = map(snapshot.raw, ("proponentes", "proveedores", "grupos", "procesos"))
    return Store(spark, root).write(
        "core/proponentes", participants.build_bidder_list(*sources)
    )


def consortium_members(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute consortium member weights and write invalid consortia to a separate table."""
    raw_consortia = Snapshot(spark, data_dir).raw("grupos")
    store = Store(spark, root)
    members = store.write(
        "core/grupos", participants.compute_member_weights(raw_consortia)
    )
    store.write(
        "core/grupos_observados",
        participants.find_invalid_consortia(raw_consortia, members),
    )
    return members


def latest_plans(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the line items of the latest purchase plan for each buyer and year."""
    plan_lines = get_latest_plan_lines(Snapshot(spark, data_dir).raw("plan"))
    return Store(spark, root).write("core/plan", plan_lines)


def upserted_contracts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert all daily pulls into the raw contracts, keeping rows without a contract ID."""
    snapshot = Snapshot(spark, data_dir)
    dataset = datasets.CONTRACTS
    with staging() as stage:
        merged = upsert_pulls(
            dataset, snapshot.raw(dataset.name), snapshot.pulls(dataset.name), stage
        )
        return Store(spark, root).write(
            "raw/contratos_vigentes", dataset.pinned(merged)
        )


def linked_orders(
    spark: SparkSession, data_dir: str, orders: DataFrame | None = None
) -> DataFrame:
    """Link online store orders (the ``ordenes`` dataset by default) to buyers and suppliers."""
    snapshot = Snapshot(spark, data_dir)
    return names.link_orders(
        snapshot.raw("ordenes") if orders is None else orders,
        CONTRACT_CLEANING.typed(snapshot.raw("contratos"), *names.CONTRACT_INPUTS),
        TENDER_CLEANING.typed(snapshot.raw("procesos"), *names.TENDER_INPUTS),
    )


def supplier_suggestions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fuzzy-match unresolved suppliers to the registry; store results separately for manual review."""
    snapshot = Snapshot(spark, data_dir)
    raw_contracts = snapshot.raw("contratos")
    contracts = CONTRACT_CLEANING.typed(
        raw_contracts, "nombre_contratista", "contratista_resuelto"
    )
    suggestions = names.suggest_supplier_matches(contracts, snapshot.raw("proveedores"))
    return Store(spark, root).write("review/sugerencias_contratistas", suggestions)
