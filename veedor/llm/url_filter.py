"""Apply allow and block rules to URLs, following redirects and canonical links.

A blocked page is often reachable at other addresses. Addresses connected by redirects or canonical
links, directly or transitively, are aliases. A block on one propagates to all of them, except those
that a rule explicitly allows. Only Spark's built-in functions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns
from veedor.llm.frames import unpack_row
from veedor.operators.components import connected_components
from veedor.operators.joins import lookup_join
from veedor.operators.rows import derive
from veedor.operators.staging import materialize

RULE_SCHEMA = "verdict string, host string, path string"

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
_REFERENCE = r"^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)([^#]*)"

# Also match comments and scripts so that tags inside them are skipped.
_TAG = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
_CANONICAL = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]+)"""


def _regex_group(text: str, pattern: str, group: int) -> str:
    return f"coalesce(regexp_extract({text}, {literal(pattern)}, {group}), '')"


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _parse_url(url: str) -> dict[str, str]:
    """Build SQL expressions for a URL's host, path and address (no scheme or fragment)."""
    host, path, query = (_regex_group(url, _URL, group) for group in (1, 2, 3))
    host = _ascii_lower(host)
    return {
        "host": host,
        "path": path,
        "address": f"nullif({host}, '') || {path} || {query}",
    }


def _remove_dot_segments(path: str) -> str:
    """Build a SQL expression that resolves the ``.`` and ``..`` segments of a path."""
    terminated_path = f"IF({path} RLIKE '/[.][.]?$', {path} || '/', {path})"
    merge_expr = (
        "CASE part WHEN '.' THEN kept WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))"
        " ELSE concat(kept, array(part)) END"
    )
    empty_array = "CAST(array() AS ARRAY<STRING>)"
    return f"array_join(aggregate(split({terminated_path}, '/'), {empty_array}, (kept, part) -> {merge_expr}), '/')"


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Extract ``source`` and ``target`` URLs from canonical links and meta refreshes in ``html``.

    Relative targets are resolved against the page's ``url``. Null or malformed HTML yields no link.
    """
    tag_target = (
        f"{_regex_group('tag', _CANONICAL, 1)} || {_regex_group('tag', _REFRESH, 1)}"
    )
    targets_expr = (
        f"transform(regexp_extract_all(html, {literal(_TAG)}, 1), tag -> {tag_target})"
    )
    references = derive(pages, "url", found=targets_expr).selectExpr(
        "url", "explode(found) AS reference"
    )
    url_parts = ("scheme", "authority", "path", "query")
    reference = "replace(reference, '&amp;', '&')"
    parsed = derive(
        references.filter("reference <> ''"),
        "url",
        **{
            name: _regex_group(reference, _REFERENCE, group)
            for group, name in enumerate(url_parts, 1)
        },
        **{
            f"own_{name}": _regex_group("url", _URL, group)
            for group, name in enumerate(url_parts[1:], 1)
        },
    )
    base_dir = "coalesce(nullif(regexp_extract(own_path, '(?s)^.*/', 0), ''), '/')"
    resolved = derive(
        parsed.filter("scheme = '' OR authority <> ''"),
        "url",
        site="IF(scheme = '', substring_index(url, '://', 1) || ':', scheme)"
        " || IF(authority = '', '//' || own_authority, authority)",
        full_path="CASE WHEN authority <> '' OR startswith(path, '/') THEN path"
        f" WHEN path = '' THEN own_path ELSE {base_dir} || path END",
        full_query="IF(authority || path || query = '', own_query, query)",
    )
    target = f"site || {_remove_dot_segments('full_path')} || full_query"
    return resolved.select(*named_columns(source="url", target=target))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``allows`` flag per matched ``host`` and ``path``.

    Both steps are equi-joins, so a URL is never paired with non-matching rules, even with millions
    of rules or many rules for a single host.
    """
    rules = rules.filter("verdict IN ('allow', 'block') AND host <> ''").select(
        *named_columns(
            domain=_ascii_lower("host"),
            prefix="coalesce(path, '')",
            allows="verdict = 'allow'",
        )
    )
    max_depth = rules.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]
    depths = f"sequence(1, least(size(split(host, '[.]')), {max_depth}))"
    domains = f"explode(transform({depths}, depth -> substring_index(host, '.', -depth))) AS domain"
    prefix_lengths = rules.groupBy("domain").agg(
        *named_columns(sizes="collect_set(length(prefix))")
    )
    candidates = lookup_join(
        urls.selectExpr("host", "path", domains), prefix_lengths, "domain", "inner"
    )
    prefixes = (
        "explode(array_distinct(transform(sizes, size -> left(path, size)))) AS prefix"
    )
    matches = candidates.selectExpr("*", prefixes).join(rules, ["domain", "prefix"])
    priority = (
        "struct(length(domain || prefix) AS size, allows, domain || prefix AS rule)"
    )
    best_matches = matches.groupBy("host", "path").agg(
        *named_columns(best=f"max({priority})")
    )
    return best_matches.select("host", "path", "best.rule", "best.allows")


def classify_urls(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` of each ``url``.

    A rule (``RULE_SCHEMA``) matches URLs on its host and all subdomains by path prefix. The longest
    rule takes precedence, and ties go to allow. A URL with no matching rule is blocked if a rule
    blocks any of its aliases, crawled or not, and otherwise gets ``default``. ``blocked_alias`` is
    the lexicographically smallest such address. ``aliases`` has ``source`` and ``target`` URLs.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no alias. Rules
    without a host or verdict and links with a null endpoint are ignored; a rule with a null path
    matches all paths. The new columns overwrite existing columns of the same name.
    """
    links = materialize(aliases.select("source", "target"))
    endpoints = derive(
        links.selectExpr("explode(array(source, target)) AS url"), **_parse_url("url")
    )
    parsed_pages = pages.select(*named_columns(row="struct(*)", **_parse_url("url")))
    join_keys = ["host", "path"]
    matches = materialize(
        _match_rules(
            parsed_pages.select(*join_keys).union(endpoints.select(*join_keys)), rules
        )
    )

    edges = derive(
        links,
        **{column: _parse_url(column)["address"] for column in ("source", "target")},
    )
    components = connected_components(edges, task_edges=0).selectExpr(
        "node AS address", "component"
    )
    blocked = endpoints.join(matches.filter("NOT allows"), join_keys).join(
        components, "address"
    )
    blocked_components = blocked.groupBy("component").agg(
        *named_columns(culprit="min(address)")
    )
    blocked_aliases = lookup_join(
        components, blocked_components, "component", "inner"
    ).select("address", "culprit")

    classified = lookup_join(
        parsed_pages.join(matches, join_keys, "left"), blocked_aliases, "address"
    ).select(
        "*",
        *named_columns(
            verdict="CASE WHEN allows THEN 'allow' WHEN NOT allows OR culprit IS NOT NULL"
            f" THEN 'block' ELSE {literal(default)} END",
            blocked_alias="IF(rule IS NULL, culprit, NULL)",
        ),
    )
    return unpack_row(classified, "host", "path", "rule", "verdict", "blocked_alias")
