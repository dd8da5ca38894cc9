"""DuckDB SQL reference implementations of each job, used by tests to verify results.

Each package's ``sql`` folder holds one SELECT per file, written for clarity rather than scale. A
file can reference another by name, as if it were a table. The macro ``@rule(column)`` expands to
the expression in ``functions/sql/rule.sql``, with ``$1`` and ``$2`` as argument placeholders. The
directive ``-- replace: a with b`` redirects references from ``a`` to ``b`` in every file that the
statement uses, except ``b`` itself.
"""

import re
from pathlib import Path

_TABLE = re.compile(r"\b(FROM|JOIN) (\w+)")
_RULE = re.compile(r"@(\w+)\(([^()]*)\)")
_REPLACEMENT = re.compile(r"^-- replace: (\w+) with (\w+)$", re.MULTILINE)
_COMMENT = re.compile(r"^ *--.*\n", re.MULTILINE)


def build_statement(name: str, *extra_packages: Path) -> str:
    """Build a self-contained statement for the named SQL file, with its dependencies as CTEs."""
    sql_files = {
        path.stem: path
        for package in (Path(__file__).parent, *extra_packages)
        for path in package.glob("*/sql/*.sql")
    }
    ctes: dict[str, str] = {}

    def read_sql(stem: str) -> str:
        return sql_files[stem].read_text(encoding="utf-8")

    def expand_macro(call: re.Match) -> str:
        arguments = call[2].split(", ")
        body = re.sub(
            r"\$(\d)", lambda match: arguments[int(match[1]) - 1], read_sql(call[1])
        )
        return f"({_RULE.sub(expand_macro, _COMMENT.sub('', body).strip())})"

    def resolve_table(table: str, replacements: dict[str, str]) -> str:
        if table in replacements:
            return resolve_table(replacements[table], {})
        if table not in sql_files:
            return table
        alias = f"{table}_replaced" if replacements else table
        if alias not in ctes:
            body = _RULE.sub(expand_macro, _COMMENT.sub("", read_sql(table)))
            ctes[alias] = _TABLE.sub(
                lambda ref: f"{ref[1]} {resolve_table(ref[2], replacements)}", body
            )
        return alias

    final_alias = resolve_table(name, dict(_REPLACEMENT.findall(read_sql(name))))
    cte_sql = ",\n".join(f"{alias} AS (\n{body})" for alias, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {final_alias}"
