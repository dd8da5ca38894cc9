"""Expose the row-level rules as SQL functions for analysts and load filters."""

import inspect

from pyspark.sql import SparkSession

from veedor.functions import identity, published

_RETURN_TYPES = {
    published.cleaned: "STRING",
    published.as_boolean: "BOOLEAN",
    published.as_date: "DATE",
    published.as_amount: "DECIMAL(24, 2)",
    published.as_integer: "INT",
    published.notice_uid: "STRING",
    identity.digits: "STRING",
    identity.check_digit: "INT",
    identity.canonical_nit: "STRING",
    identity.canonical_document: "STRING",
    identity.supplier_key: "STRING",
}
RULES = {rule.__name__: rule for rule in _RETURN_TYPES}


def register_rules(spark: SparkSession, *names: str) -> None:
    """Register the named rules (default: all) as temporary SQL functions under their Python names.

    Spark inlines SQL functions, so ``SELECT canonical_nit(nit_entidad)`` runs no Python code.
    """
    for name in names or RULES:
        rule = RULES[name]
        parameters = list(inspect.signature(rule).parameters)
        signature = ", ".join(f"{parameter} STRING" for parameter in parameters)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature})"
            f" RETURNS {_RETURN_TYPES[rule]} RETURN {rule(*parameters)}"
        )
