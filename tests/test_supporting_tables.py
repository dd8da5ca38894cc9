"""Check that the supporting tables written by each job are consistent with its result."""

from tests.comparison import assert_rows, run_sql
from veedor.core import queries as core
from veedor.flags import queries as flags
from veedor.metrics import queries as metrics
from veedor.metrics.thresholds import THRESHOLDS_FILE, Thresholds
from veedor.network import queries as network
from veedor.plans import platforms


def test_member_allocations_sum_to_monthly_spend(spark, tiny_data_dir, store):
    spend = flags.beneficiary_spend(spark, tiny_data_dir, store.root)
    allocations = store.read("flags/reparto")
    assert allocations.dropna(subset="codigo_participante").count() > 0
    assert_rows(
        allocations.groupBy().sum("valor_recibido"),
        spend.groupBy().sum("valor").collect(),
    )


def test_cobidding_tender_details_match_pair_counts(spark, data_dir, store):
    pairs = (
        network.partner_cobidding(spark, data_dir, store.root)
        .drop("n_grupos")
        .collect()
    )
    assert pairs
    assert_rows(
        store.read("network/socios_rivales").groupBy("codigo_a", "codigo_b").count(),
        pairs,
    )


def test_members_bidding_against_own_group_are_listed(spark, data_dir, store):
    network.group_overlap(spark, data_dir, store.root)
    reference_sql = """
        SELECT DISTINCT codigo_grupo, codigo_participante, id_procedimiento
        FROM raw_proponentes whole JOIN raw_proponentes part USING (id_procedimiento)
        JOIN raw_grupos
            ON codigo_grupo = whole.codigo_proveedor AND codigo_participante = part.codigo_proveedor
        WHERE codigo_grupo <> codigo_participante
    """
    assert_rows(
        store.read("network/grupo_y_miembro"), run_sql(reference_sql, data_dir)[1]
    )


def test_unique_contracts_view_excludes_duplicates(spark, tiny_data_dir, store):
    unified = core.unified_contracts(spark, tiny_data_dir, store.root)
    duplicates = unified.select("duplicado_de").dropna()
    assert (
        unified.count() - spark.table("contratos_unicos").count()
        == duplicates.count()
        > 0
    )
    assert duplicates.subtract(
        store.read(platforms.MATCHES).select("duplicado_de")
    ).isEmpty()


def test_calibrated_thresholds_file_matches_returned_rows(spark, tiny_data_dir, store):
    rows = metrics.calibrated_thresholds(spark, tiny_data_dir, store.root).collect()
    assert sorted(Thresholds.read(spark, store.path(THRESHOLDS_FILE)).rows()) == sorted(
        rows
    )
