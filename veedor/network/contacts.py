"""Link suppliers that share a legal representative, phone number or email address.

Suppliers are never matched by name. Contacts shared by thousands of suppliers are retained: linking
suppliers to the contact instead of pairwise keeps the cost linear in the size of the registry.
"""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.functions.identity import significant_digits
from veedor.operators.components import connected_components
from veedor.operators.joins import lookup_join
from veedor.operators.paths import nearest_sources
from veedor.operators.rows import unpivot_expr

CONTACT_KINDS = {
    "representante": significant_digits("numero_doc_representante_legal"),
    "telefono": significant_digits("telefono"),
    "correo": "IF(contains(correo, '@'), lower(trim(correo)), NULL)",
}
_CONTACT = ("tipo", "valor")


def _extract_contacts(raw_suppliers: DataFrame) -> DataFrame:
    return (
        raw_suppliers.selectExpr("codigo", unpivot_expr(CONTACT_KINDS, *_CONTACT))
        .dropna()
        .distinct()
    )


def _shared_contacts(raw_suppliers: DataFrame) -> DataFrame:
    """Return each supplier's shared contacts, with the ``smallest`` supplier code per contact."""
    contacts = _extract_contacts(raw_suppliers)
    contact_stats = contacts.groupBy(*_CONTACT).agg(
        *named_columns(smallest="min(codigo)", holders="count(*)")
    )
    return lookup_join(contacts, contact_stats.filter("holders > 1"), _CONTACT, "inner")


def shared_contact_lists(raw_suppliers: DataFrame) -> DataFrame:
    """Return one row per shared contact, with a sorted array of supplier codes."""
    return (
        _extract_contacts(raw_suppliers)
        .groupBy(*_CONTACT)
        .agg(
            *named_columns(
                n_proveedores="count(*)", codigos="sort_array(collect_list(codigo))"
            )
        )
        .filter("n_proveedores > 1")
    )


def supplier_clusters(raw_suppliers: DataFrame) -> DataFrame:
    """Label each supplier with the smallest code in its connected component of shared contacts."""
    components = connected_components(
        _shared_contacts(raw_suppliers).select("codigo", "smallest")
    )
    codes = raw_suppliers.selectExpr("codigo AS node").distinct()
    return codes.join(components, "node", "left").selectExpr(
        "node AS codigo",
        "coalesce(component, node) AS cluster_id",
        "coalesce(size, 1) AS n_proveedores",
    )


def distances_to_sanctioned(
    raw_suppliers: DataFrame, memberships: DataFrame, raw_sanctions: DataFrame
) -> DataFrame:
    """Count hops via contacts and consortia to the nearest supplier run by a sanctioned person."""
    sanctioned = raw_sanctions.select(
        *named_columns(person=significant_digits("numero_identificacion"))
    )
    person_ids = f"array({significant_digits('nit')}, {CONTACT_KINDS['representante']})"
    supplier_principals = raw_suppliers.selectExpr(
        "codigo AS node", f"explode({person_ids}) AS person"
    )
    contact_edges = _shared_contacts(raw_suppliers).selectExpr(
        "codigo AS node", "concat(tipo, ':', valor) AS hub"
    )
    consortium_edges = memberships.selectExpr(
        "explode(array(codigo_grupo, codigo_participante)) AS node",
        "to_json(array(codigo_grupo, codigo_participante)) AS hub",
    )
    sources = lookup_join(supplier_principals, sanctioned.distinct(), "person", "semi")
    distances = nearest_sources(contact_edges.union(consortium_edges), sources)
    return distances.selectExpr("node AS codigo", "hops AS saltos", "origin AS origen")
