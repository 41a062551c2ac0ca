"""Classify pages by URL rules and block aliases of blocked URLs, using only DataFrame operations.

Two URLs are aliases if they are connected by redirects and canonical links in either direction,
including through uncrawled URLs. The scheme and fragment are ignored when comparing URLs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import web_links
from cohortwise.llm.components import connected_components
from cohortwise.llm.letters import lower_ascii
from cohortwise.operators.skew import detect_hot_keys, join_dimension, lookup_join
from cohortwise.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Maximum number of labels in a domain name, and therefore in a rule's host.
_MAX_LABELS = 127


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """A table of ``verdict`` and ``rule`` from a few pairs like ("block", "example.com/de/")."""
    rule_structs = [F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules]
    rule_array = F.array(*rule_structs).cast(
        "array<struct<verdict: string, rule: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def _with_host_and_path(df: DataFrame, url: Column) -> DataFrame:
    return df.withColumns(
        {"host": web_links.extract_host(url), "path": web_links.extract_path(url)}
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching ``rule`` and its ``verdict`` for each row's ``host`` and ``path``."""
    n_labels = F.least(F.regexp_count("host", F.lit(r"\.")) + 1, F.lit(_MAX_LABELS))
    domain_suffixes = F.transform(
        F.sequence(F.lit(1), n_labels),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == ALLOW, "rule", "verdict"
    )
    best_matches = (
        df.select("host", "path", F.explode(domain_suffixes).alias("domain"))
        .transform(join_dimension, rules, ["domain"])
        .filter(F.startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return lookup_join(df, best_matches, "host", "left", more_keys=["path"])


def _find_blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each ``address`` that has blocked aliases to the lexicographically smallest one."""
    resolved = web_links.resolve_targets(links)
    edges = resolved.select(
        web_links.extract_address(F.col("url")).alias("left"),
        web_links.extract_address(F.col("target")).alias("right"),
    )
    aliases = connected_components(edges)
    blocked_components = (
        _match_rules(
            _with_host_and_path(aliases, F.concat(F.lit("://"), "node")), rules
        )
        .filter(F.col("verdict") == BLOCK)
        .groupBy("component")
        .agg(F.min("node").alias("blocked_alias"))
    )
    blocked_aliases = lookup_join(aliases, blocked_components, "component")
    return blocked_aliases.select(F.col("node").alias("address"), "blocked_alias")


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``blocked_alias`` per row.

    ``rules`` has a ``verdict`` (allow or block) and a ``rule`` (a host plus a path prefix). A rule
    matches the host and all its subdomains. The longest match takes precedence and allow wins ties.
    An explicitly allowed page is allowed regardless of its aliases. An unmatched page is blocked if
    a rule blocks any of its aliases (reported in ``blocked_alias``) and is allowed otherwise.

    Links come from the canonical and refresh tags in the pages' ``html``, and from ``redirects``,
    a crawler log of ``url`` and ``target``. A null URL, or one without ``://``, has an empty host
    and path and no aliases. Null HTML has no links. Null and duplicate ids are preserved.
    Incomplete rules and other columns are ignored. With no rules, every page is allowed.
    """
    domain = F.substring_index("rule", "/", 1)
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (domain != "")).select(
        "rule",
        "verdict",
        lower_ascii(domain).alias("domain"),
        F.substr("rule", F.length(domain) + 1).alias("prefix"),
    )
    targets = web_links.extract_alias_targets(F.col("html")).alias("targets")
    parsed = _with_host_and_path(pages.select("page_id", "url", targets), F.col("url"))
    parsed = materialize(
        parsed.withColumn("address", web_links.extract_address(F.col("url"))), "urls"
    )
    links = parsed.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))

    blocking_alias = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    verdict = F.coalesce(
        "verdict", F.when(blocking_alias.isNull(), ALLOW).otherwise(BLOCK)
    )
    blocked_aliases = _find_blocked_aliases(links, rules)
    hot_keys = detect_hot_keys(parsed, "address")
    return (
        lookup_join(
            _match_rules(parsed, rules), blocked_aliases, "address", "left", hot_keys
        )
        .withColumns({"verdict": verdict, "blocked_alias": blocking_alias})
        .select("page_id", "host", "path", "rule", "verdict", "blocked_alias")
    )
