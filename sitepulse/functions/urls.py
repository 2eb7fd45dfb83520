"""URL and path expressions.

Page paths of session landing pages, event page URLs, access-log request URLs
and crawled URLs only match after the same normalisation, so every job uses
these few expressions. All are built-in Column functions (JVM side, codegen).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme "://" host at the start of a URL
SCHEME_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*"
# scheme and a non-empty host, split into (scheme://host, rest)
SCHEME_HOST_REST = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+)(.*)$"


def _root_if_empty(path: Column) -> Column:
    return F.when(path == "", F.lit("/")).otherwise(path)


def url_path(value: Column) -> Column:
    """Path of a URL or path: scheme, host, query and fragment dropped,
    trailing slashes removed, the root stays '/'. Null stays null."""
    s = F.trim(value)
    s = F.regexp_replace(s, SCHEME_HOST, "")
    s = F.regexp_replace(s, r"[?#].*$", "")
    s = F.regexp_replace(s, r"/+$", "")
    return _root_if_empty(s)


def request_path(url: Column) -> Column:
    """Path of an access-log request: the part before '?', trailing slashes
    removed, the root stays '/'."""
    s = F.substring_index(F.trim(url), "?", 1)
    s = F.regexp_replace(s, r"/+$", "")
    return _root_if_empty(s)


def has_scheme_host(url: Column) -> Column:
    """True when the URL starts with a scheme and a non-empty host."""
    return F.coalesce(F.trim(url).rlike(SCHEME_HOST_REST), F.lit(False))


def normalise_url(url: Column) -> Column:
    """Canonical form of an absolute URL: scheme and host lower-cased,
    trailing slashes removed. Null when the URL has no scheme or host."""
    s = F.trim(url)
    head = F.lower(F.regexp_extract(s, SCHEME_HOST_REST, 1))
    rest = F.regexp_extract(s, SCHEME_HOST_REST, 2)
    joined = F.regexp_replace(F.concat(head, rest), r"/+$", "")
    return F.when(has_scheme_host(url), joined)


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL, else null."""
    s = F.trim(url)
    hostpart = F.regexp_extract(s, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]+)", 1)
    host = F.regexp_replace(hostpart, r"^[^@]*@", "")
    host = F.regexp_replace(host, r":\d+$", "")
    return F.when(has_scheme_host(url), F.lower(host))


def path_section(path: Column, root_label: str | None = None) -> Column:
    """First segment of a normalised path; ``root_label`` (or null) for '/'."""
    first = F.split_part(F.regexp_replace(path, r"^/+", ""), F.lit("/"), F.lit(1))
    return F.when(path.isNull(), None).when(first == "", F.lit(root_label)).otherwise(first)


def url_path_sql(name: str) -> str:
    """Spark SQL text of :func:`url_path` over column ``name`` (one parse
    instead of one call per operator when plans are built)."""
    inner = (f"regexp_replace(regexp_replace(regexp_replace(trim(`{name}`), "
             f"'^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*', ''), '[?#].*$', ''), '/+$', '')")
    return f"CASE WHEN `{name}` IS NULL THEN NULL ELSE coalesce(nullif({inner}, ''), '/') END"


def request_path_sql(name: str) -> str:
    """Spark SQL text of :func:`request_path` over column ``name``."""
    inner = f"regexp_replace(substring_index(trim(`{name}`), '?', 1), '/+$', '')"
    return f"CASE WHEN `{name}` IS NULL THEN NULL ELSE coalesce(nullif({inner}, ''), '/') END"


# Dotted IPv4 address with each part 0-255.
IPV4 = r"^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$"
# IPv6 address: hexadecimal groups with at most one '::' abbreviation.
IPV6 = r"^(?=.*:)(?!.*:::)(?!(?:.*::){2})[0-9A-Fa-f:.]{2,45}$"


def is_valid_ip(ip: Column) -> Column:
    """True for a well-formed IPv4 or IPv6 address (trimmed), else false."""
    s = F.trim(ip)
    return F.coalesce(s.rlike(IPV4) | (s.rlike(IPV6) & (F.size(F.split(s, ":")) <= 9)), F.lit(False))
