"""Tests for URL rules and block propagation across aliases. All URLs and pages are synthetic."""

from tests.comparison import assert_rows
from tests.llm.corpus import with_conflicting_columns
from veedor.llm.queries import URL_RULES
from veedor.llm.url_filter import RULE_SCHEMA, extract_aliases, classify_urls
from veedor.sources.literals import create_local_dataframe


def run_url_filter(spark, urls, links=(), rules=URL_RULES):
    pages = create_local_dataframe(spark, [(url,) for url in urls], "url string")
    return classify_urls(
        with_conflicting_columns(pages, ["host", "rule", "address", "row", "allows"]),
        create_local_dataframe(spark, rules, RULE_SCHEMA),
        create_local_dataframe(spark, links, "source string, target string"),
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "net"
    expected = [
        ("http://a.com/x", "a.com", "/x", "com/", "allow"),
        (
            "HTTP://B.Example.COM/en/?q",
            "b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://É.net/es/1#/x", "É.net", "/es/1", "net/es/", "block"),
        ("http://a.net/es", "a.net", "/es", None, "allow"),
        ("http://a.com?u=http://b.net/fr/", "a.com", "", None, "allow"),
        (f"http://{long_host}/fr/", long_host, "/fr/", "net/fr/", "block"),
        ("http://tie.org/a", "tie.org", "/a", "tie.org/", "allow"),
        ("http://all.org", "all.org", "", "all.org", "block"),
        *((url, "", "", None, "allow") for url in (None, None, "", "a.net/es/")),
    ]
    rules = [
        *URL_RULES,
        *URL_RULES,
        ("block", "tie.org", "/"),
        ("allow", "tie.org", "/"),
    ]
    rules += [("block", "ALL.org", None), ("block", None, "/"), (None, "a.com", "/x")]
    result = run_url_filter(spark, [row[0] for row in expected], rules=rules)
    assert_rows(result.select("url", "host", "path", "rule", "verdict"), expected)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    chain = [f"http://hop.org/{n}" for n in range(6)]
    links = [*zip(chain, chain[1:]), (chain[-1], "http://uncrawled.net/es/")]
    links += [("http://a.com/", chain[2]), (chain[3], chain[0]), (chain[0], chain[0])]
    links += [
        ("http://fine.org/", "http://b.com/"),
        (None, chain[1]),
        ("broken", chain[1]),
    ]
    expected = [
        *(
            (url, "block", "uncrawled.net/es/")
            for url in (*chain, "https://HOP.org/1#top")
        ),
        *(
            (url, "allow", None)
            for url in ("http://a.com/", "http://fine.org/", "broken", None)
        ),
        ("http://hop.org/1?other", "allow", None),
    ]
    result = run_url_filter(spark, [row[0] for row in expected], links)
    assert_rows(result.select("url", "verdict", "blocked_alias"), expected)


def test_extracts_and_resolves_canonical_links_and_redirects(spark):
    url = "https://site.org/a/b/page?x=1"
    targets = {
        '<link rel="canonical" href="http://other.org/p?a=1&amp;b">': "http://other.org/p?a=1&b",
        "<LINK HREF='//cdn.org/p#part' REL=canonical>": "https://cdn.org/p",
        '<link\nrel="canonical" href="/top"/>': "https://site.org/top",
        '<link rel="canonical" href="../.././../c/..">': "https://site.org/",
        '<link rel="canonical" href="?y=2">': "https://site.org/a/b/page?y=2",
        '<meta content="0; URL=next" http-equiv="Refresh">': "https://site.org/a/b/next",
    }
    ignored = [
        *(None, "", "<link " * 50_000, '<link rel="stylesheet" href="/style">'),
        '<!-- <link rel="canonical" href="/old"> --><link rel="canonical" href="mailto:a">',
        '<script>"<link rel=canonical href=/code>"</script>',
    ]
    rows = [(url, html) for html in (*targets, *ignored)]
    pages = create_local_dataframe(spark, rows, "url string, html string")
    assert_rows(extract_aliases(pages), [(url, target) for target in targets.values()])


def test_empty_pages_and_rules_return_no_rows(spark):
    assert_rows(run_url_filter(spark, [], rules=[]), [])
