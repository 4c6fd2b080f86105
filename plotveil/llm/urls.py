"""Column expressions for parsing URLs and extracting canonical links and redirect targets.

All of them use built-in Spark functions, and none fails on a malformed URL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotveil.functions.binding import bind

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_PATTERN = rf"\A{_SCHEME_PATTERN}//[^/?#]*"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?:utm_\w+|gclid|fbclid|msclkid)"
# Also match comments and scripts, so that tags inside them are skipped.
_LINK_OR_META_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, or an empty string if there is none.

    The host is everything after the first `://` up to `/`, `?` or `#`.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_path(url: Column) -> Column:
    """Return the URL path, or an empty string if the URL is null or has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def normalized_url_key(url: Column) -> Column:
    """Return a key shared by equivalent URLs, or null if the URL has no host.

    Ignores the scheme, host case, default ports, tracking parameters and the fragment.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url), r":(?:80|443)\z", ""), F.lit("")
    )
    query = F.regexp_extract(url, r"\A[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(query, rf"(?<=[?&]){_TRACKING_PARAM_PATTERN}=[^&]*&?", "")
    path = F.regexp_replace(extract_path(url), r"\A\z", "/")
    return F.concat(host, path, F.regexp_replace(query, r"[?&]\z", ""))


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the `.` and `..` segments of an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )
    return F.when(
        path.contains("/."), F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against the `base` URL, following RFC 3986."""
    origin = F.regexp_extract(base, _ORIGIN_PATTERN, 0)
    base_dir = F.regexp_replace(
        F.regexp_extract(extract_path(base), r"(?s)\A.*/", 0), r"\A\z", "/"
    )
    prefix = (
        F.when(reference.rlike(rf"\A{_SCHEME_PATTERN}"), "")
        .when(
            reference.startswith("//"),
            F.regexp_extract(base, rf"\A{_SCHEME_PATTERN}", 0),
        )
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), F.regexp_extract(base, r"\A[^?#]*", 0))
        .when(reference.rlike(r"\A(?:#|\z)"), F.substring_index(base, "#", 1))
        .otherwise(F.concat(origin, base_dir))
    )

    def normalize_path(url: Column) -> Column:
        url_origin, suffix = F.regexp_extract(
            url, _ORIGIN_PATTERN, 0
        ), F.regexp_extract(url, r"(?s)[?#].*", 0)
        normalized = F.concat(
            url_origin, _remove_dot_segments(extract_path(url)), suffix
        )
        return F.when(url.rlike(_ORIGIN_PATTERN), normalized).otherwise(url)

    return bind(F.concat(prefix, reference), normalize_path)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", 1
    )
    return F.regexp_replace(value, r"""\A["']\s*|["']\z""", "")


def _extract_alias_target(tag: Column) -> Column:
    """Return the target of a canonical link or meta refresh tag, or null for any other tag."""
    is_canonical = _extract_attribute(tag, "rel").rlike(
        r"(?i)(?:\A|\s)canonical(?:\s|\z)"
    )
    is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    refresh_pattern = r"""(?i)\A[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""
    target = F.when(
        tag.rlike("(?i)^<link") & is_canonical, _extract_attribute(tag, "href")
    ).when(
        is_refresh,
        F.regexp_extract(_extract_attribute(tag, "content"), refresh_pattern, 1),
    )
    return F.nullif(F.replace(F.trim(target), F.lit("&amp;"), F.lit("&")), F.lit(""))


def extract_alias_references(html: Column) -> Column:
    """Return the unresolved targets of a page's canonical links and meta refresh redirects."""
    tags = F.array_remove(
        F.regexp_extract_all(html, F.lit(_LINK_OR_META_PATTERN), 1), ""
    )
    return F.array_compact(F.transform(tags, _extract_alias_target))
