"""Column expressions for parsing and resolving URLs. None of them raises on malformed input."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    translate,
    when,
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Second-level labels that form a public suffix with a country-code TLD, as in example.co.uk.
_PUBLIC_LABELS = "ac|co|com|edu|gov|net|org"


def host(url: Column) -> Column:
    """Return the ASCII-lowercased authority after the first ``://``, or an empty string."""
    authority = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(authority, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """Return the path without query or fragment, or an empty string if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def site(url: Column) -> Column:
    """Return the host without userinfo, port or trailing dot."""
    return regexp_replace(host(url), r"^.*@|\.?(:\d*)?\z", "")


def registered_domain(hostname: Column) -> Column:
    """Return the registered domain of a hostname. IP addresses are returned unchanged."""
    pattern = rf"(?:^|\.)([^.]*+(?:\.(?:{_PUBLIC_LABELS})\.[a-z]{{2}}|\.[^.]*+)?)\z"
    return when(suffix(hostname) == "", hostname).otherwise(
        regexp_extract(hostname, pattern, 1)
    )


def suffix(hostname: Column) -> Column:
    """Return the top-level domain, or an empty string for IP addresses and single-label hosts."""
    return regexp_extract(hostname, r"\.([a-z][^.]*+)\z", 1)


def resource(url: Column) -> Column:
    """Return the host, path and query without scheme or fragment, or null if there is no host."""
    path_and_query = regexp_extract(url, r"://[^/?#]*/?([^#]*)", 1)
    return when(site(url) != "", concat(site(url), lit("/"), path_and_query))


def resolve(reference: Column, base: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL and return the absolute URL."""

    def prepend_base(pattern: str) -> Column:
        return concat(regexp_extract(base, pattern, 0), reference)

    origin = regexp_extract(base, r"^.*?://[^/?#]*", 0)
    reference_path = regexp_extract(reference, r"^[^?#]*", 0)
    base_dir = when(reference_path.startswith("/"), "").otherwise(
        concat(regexp_replace(path(base), r"/[^/]*+\z", ""), lit("/"))
    )
    full_path = _remove_dot_segments(concat(base_dir, reference_path))
    return (
        when(reference.rlike(r"^[A-Za-z][\w+.-]*:"), reference)
        .when(reference.startswith("//"), prepend_base(r"^[^:]*:"))
        .when(reference.startswith("?"), prepend_base(r"^[^?#]*"))
        .when(reference_path == "", prepend_base(r"^[^#]*"))
        .otherwise(concat(origin, full_path, regexp_extract(reference, r"[?#].*", 0)))
    )


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*+\z", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    terminated_path = regexp_replace(absolute_path, r"(/\.\.?)\z", "$1/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )
