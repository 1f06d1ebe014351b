"""Column expressions for parsing URLs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.llm.words import ascii_lower

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS = r"\A([0-9.]+|\[.*\])\z"

# Common multi-label public suffixes. Any top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
    "wordpress.com",
)


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if missing."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def public_suffix(
    host_name: Column, suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> Column:
    """Extract the longest public suffix of a host; empty for an IP address."""
    normalized = _normalize_host(host_name)
    return F.when(normalized.rlike(_IP_ADDRESS), "").otherwise(
        F.regexp_extract(normalized, _build_suffix_pattern(suffixes, ""), 1)
    )


def registered_domain(
    host_name: Column, suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> Column:
    """Extract a host's public suffix and the label before it (eTLD+1). An IP address is its own domain."""
    normalized = _normalize_host(host_name)
    return F.when(normalized.rlike(_IP_ADDRESS), normalized).otherwise(
        F.regexp_extract(
            normalized, _build_suffix_pattern(suffixes, r"(?:[^.]+\.)?"), 1
        )
    )


def _normalize_host(host_name: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(host_name, r"\A.*@|\.?:[0-9]*\z|\.\z", "")


def _build_suffix_pattern(suffixes: Sequence[str], prefix_pattern: str) -> str:
    alternatives = "|".join([*map(re.escape, suffixes), "[^.]+"])
    return rf"(?:\A|\.)({prefix_pattern}(?:{alternatives}))\z"
