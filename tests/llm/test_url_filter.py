"""Tests for URL filter rules and aliases. All pages are synthetic."""

from urllib.parse import urljoin, urlsplit

from pyspark.sql import functions as F

from cohortwise.llm import queries, settings, web_links
from cohortwise.llm.tables import CORPUS_TABLES
from cohortwise.llm.url_filter import classify_urls, create_rule_table
from cohortwise.sources.tables import create_local_df
from tests.llm.corpus import (
    find_connected_components,
    read_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def run_url_filter(spark, rows, rules=settings.URL_RULES, redirects=None):
    pages_df = add_conflicting_columns(
        create_local_df(spark, rows, CORPUS_TABLES["pages"])
    )
    redirects_df = redirects and create_local_df(
        spark, redirects, "url string, target string"
    )
    return collect_rows(
        classify_urls(pages_df, create_rule_table(spark, rules), redirects_df)
    )


def make_canonical_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://example.com/de/?u=http://b.org/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.example.org/fr/a\nb": (
            "É.example.org",
            "/fr/a\nb",
            "org/fr/",
            "allow",
        ),
        f"http://{'a.' * 3000}net/": ("a." * 3000 + "net", "/", "net/", "block"),
        "file:///net/": ("", "/net/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(n, url, None) for n, url in enumerate(cases)]
    rows += [rows[1], (None, rows[1][1], "<link " * 50_000 + "<!--" * 50_000)]
    assert_rows_equal(
        run_url_filter(spark, rows), [(n, *cases[url], None) for n, url, _ in rows]
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    refresh_html = "<META content=\"0; URL='../a?x=1&amp;y=2#top'\" HTTP-EQUIV=Refresh>"
    ignored_html = "<!-- {0} --><script>'{0}'</script>".format(
        make_canonical_html("//example.net/")
    )
    pages = {
        "http://one.test/a?x=1&y=2": (
            make_canonical_html("https://EXAMPLE.net/spam"),
            "example.net/spam",
        ),
        "https://one.test/sub/b": (refresh_html, "example.net/spam"),
        "http://one.test/a?x=1": ("", None),
        "http://example.org/fr/kept": (make_canonical_html("//one.test/sub/b"), None),
        "http://two.test/": (
            make_canonical_html("http://example.org/fr/kept"),
            "example.net/spam",
        ),
        "http://three.test": (None, "example.com/de/x"),
        "http://four.test/": (ignored_html, None),
        "http://five.test/": (
            '<link rel="stylesheet" href="//example.net/spam">',
            None,
        ),
        "http://six.test/": (make_canonical_html("mailto:nobody@example.net/"), None),
        "http://seven.test/": (
            make_canonical_html("/") + make_canonical_html("//six.test/"),
            None,
        ),
        None: (make_canonical_html("http://example.net/spam"), None),
    }
    hops = [
        "http://example.com/de/x",
        *[f"http://hop{n}.test/" for n in range(9)],
        "//three.test/",
    ]
    rows = [(n, url, html) for n, (url, (html, _)) in enumerate(pages.items())]
    result = run_url_filter(spark, rows, redirects=[*zip(hops, hops[1:]), (None, None)])
    assert [(row[4], row[5]) for row in sorted(result)] == [
        ("block" if alias else "allow", alias) for _, alias in pages.values()
    ]


def test_target_resolution_matches_urljoin(spark):
    base = "http://a.test/b/c/d?q"
    targets = "g ./g g/ /g //g.test/h ?y g?y/../x#s".split()
    targets += (
        ". .. ../ ../g ../../../g /./g g/../h g. ..g a/b/../../c/./../d/...".split()
    )
    links_df = create_local_df(
        spark, [(base, target) for target in targets], "url string, target string"
    )
    resolved_df = web_links.resolve_targets(links_df).select(
        web_links.extract_address(F.col("target"))
    )
    expected = [
        urljoin(base, target).removeprefix("http://").split("#")[0]
        for target in targets
    ]
    assert [row[0] for row in collect_rows(resolved_df)] == expected


def test_resolves_very_long_relative_link(spark):
    rows = [
        (
            1,
            "http://example.com/" + "x/" * 100_000,
            make_canonical_html("../" * 100_001 + "de/"),
        )
    ]
    assert run_url_filter(spark, rows)[0][4:] == ("block", "example.com/de/")


def test_ties_and_incomplete_rules(spark):
    rules = [
        ("block", "a.test/"),
        ("allow", "a.test/"),
        ("block", None),
        ("maybe", "b.test/"),
    ]
    rows = [(n, f"http://{host}.test/", None) for n, host in enumerate("abc")]
    result = run_url_filter(spark, rows, [*rules, ("block", "C.test")])
    assert [row[3:5] for row in sorted(result)] == [
        ("a.test/", "allow"),
        (None, "allow"),
        ("C.test", "block"),
    ]


def test_empty_tables(spark):
    assert run_url_filter(spark, []) == []
    assert run_url_filter(spark, [(1, "http://net/", "")], []) == [
        (1, "net", "/", None, "allow", None)
    ]


def test_query_classifies_every_page_without_python_udfs(spark, small_dir):
    result = queries.url_verdicts(spark, small_dir)
    assert result.count() == len(read_rows(small_dir, "pages"))
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def normalize_url(url):
    parts = urlsplit(url)
    return (
        parts.netloc.lower() + (parts.path or "/") + (parts.query and f"?{parts.query}")
    )


def get_expected_verdict(url):
    """Return the verdict of the longest matching production rule, or None if none matches."""
    parts, matches = urlsplit(url), [(0, None)]
    for verdict, rule in settings.URL_RULES:
        host, prefix = rule.split("/", 1)
        if f".{parts.netloc.lower()}".endswith(f".{host}") and parts.path.startswith(
            f"/{prefix}"
        ):
            matches.append((len(rule), verdict))
    return max(matches)[1]


def test_redirect_hub_and_chains_match_brute_force(spark, medium_dir):
    pages = [row[:2] for row in read_rows(medium_dir, "pages")]
    # Synthetic log: a third of the pages redirect to one hub; the rest share short chains in pairs.
    redirects = [(url, "http://parked.test/") for n, url in pages if n % 3 == 0]
    for n, url in pages:
        if n % 3:
            hops = [url, *(f"http://hop{hop}.test/{n // 3}" for hop in range(4))]
            redirects += zip(hops, hops[1:])
    edges = [(normalize_url(url), normalize_url(target)) for url, target in redirects]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    blocked = {
        component_id
        for node, component_id in components.items()
        if get_expected_verdict(f"//{node}") == "block"
    }
    expected = [
        (
            n,
            get_expected_verdict(url)
            or ("block" if components[normalize_url(url)] in blocked else "allow"),
        )
        for n, url in pages
    ]
    actual = run_url_filter(
        spark, [(*page, None) for page in pages], redirects=redirects
    )
    assert_rows_equal([(row[0], row[4]) for row in actual], expected)
    assert {row[4] for row in actual if row[3] is None} == {"allow", "block"}
