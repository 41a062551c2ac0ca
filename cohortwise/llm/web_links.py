"""Column expressions for parsing URLs and extracting a page's canonical and redirect links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.letters import lower_ascii

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:"

# Comments and scripts are matched only so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""
_WHITESPACE = " \t\n\f\r"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, ASCII-lowercased; empty if absent."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def extract_address(url: Column) -> Column:
    """Return the host, path and query that identify a resource, or null if there is no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.nullif(extract_host(url), F.lit("")),
        path,
        F.regexp_extract(url, _URL_PATTERN, 3),
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?i)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
    return F.concat(
        *[F.regexp_extract(tag, pattern, group_index) for group_index in (1, 2, 3)]
    )


def _extract_alias_target(tag: Column) -> Column:
    is_canonical = _extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
    is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    refresh_target = F.regexp_extract(
        _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
    )
    target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, refresh_target
    )
    return F.replace(F.btrim(target, F.lit(_WHITESPACE)), F.lit("&amp;"), F.lit("&"))


def extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""
    tags = F.array_remove(F.regexp_extract_all(html, F.lit(_TAG_PATTERN), 1), "")
    return F.filter(
        F.transform(tags, _extract_alias_target), lambda target: target != ""
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments in an absolute path, one run of ``..`` at a time."""

    def merge_chunk(acc: Column, chunk: Column) -> Column:
        combined = F.concat(acc, chunk)
        parent_count = F.regexp_count(chunk, F.lit(r"/\.\.(?=/|\z)"))
        suffix = F.call_function(
            "substring_index", combined, F.lit("/"), -2 * parent_count
        )
        trimmed = F.left(combined, F.length(combined) - F.length(suffix) - 1)
        return F.when(parent_count > 0, trimmed).otherwise(combined)

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    chunks = F.split(
        F.regexp_replace(terminated_path, r"/\.(?=/)", ""), r"(?<=/\.\.)(?=/)(?!/\.\./)"
    )
    return F.aggregate(chunks, F.lit(""), merge_chunk)


def resolve_targets(links: DataFrame) -> DataFrame:
    """Resolve each link's ``target`` against its base ``url``, as a browser would.

    The result omits the scheme. Targets such as ``mailto:`` are returned without a host.
    """
    url, target = F.col("url"), F.col("target")
    origin = F.concat(F.lit("//"), extract_host(url))
    base_dir = F.regexp_replace(extract_path(url), r"/[^/]*\z", "")
    absolute = (
        F.when(
            target.rlike(_SCHEME_PATTERN),
            F.regexp_extract(target, _SCHEME_PATTERN + "(//.*)", 1),
        )
        .when(target.startswith("//"), target)
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(origin, extract_path(url), target))
        .when(~target.rlike("^(#|$)"), F.concat(origin, base_dir, F.lit("/"), target))
    )
    normalised = F.concat(
        F.lit("://"),
        extract_host(target),
        _remove_dot_segments(extract_path(target)),
        F.regexp_extract(target, _URL_PATTERN, 3),
    )
    absolute_links = links.select("url", F.concat(F.lit(":"), absolute).alias("target"))
    return absolute_links.select("url", normalised.alias("target"))
