"""URL filtering with wildcard allow and block rules, all evaluated in a single pass per URL."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, translate

from quayside.llm.arrays import struct_column
from quayside.llm.batches import MIB, make_batched_udf, sanitize_text
from quayside.llm.globs import GlobSet

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Separates host and path in the canonical URL; neither can contain this character.
_SEPARATOR = "#"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host (including subdomains) and path prefix, e.g. ``example.org/en/``.

    In both parts, ``*`` matches any sequence of characters and ``?`` matches a single character.
    """

    verdict: str
    pattern: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or _SEPARATOR in self.pattern:
            raise ValueError(f"Not a URL rule: {self.verdict} {self.pattern}")

    def glob(self) -> str:
        """Return the glob pattern to match against a full canonical URL."""
        host, slash, path = self.pattern.partition("/")
        return f"*.{host.encode().lower().decode()}{_SEPARATOR}{slash}{path}*"


# Matches URLs whose host is missing or has a trailing dot, which could bypass the other rules.
MALFORMED_URL_RULE = UrlRule(BLOCK, "")

# Site and page categories that rarely contain useful training text.
BLOCKLIST_RULES = tuple(UrlRule(BLOCK, pattern) for pattern in """
        adult* *porn* *xxx* *casino* *poker* *betting* *viagra* *warez* *torrent* ads.* tracker.*
        */login */logout */signin */signup */cart/ */checkout */wp-admin/ */cgi-bin/
        */*/login */*/cart/ */*.exe */*.apk */*.zip
    """.split())


def sort_rules_by_precedence(rules: Iterable[UrlRule]) -> list[UrlRule]:
    """Sort rules by descending pattern length, with block rules first on ties."""
    return sorted(rules, key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK))


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    host = regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)


def classify_url(
    url: Column | str, rules: Sequence[UrlRule], default: str = ALLOW
) -> Column:
    """Return a struct with the ``pattern`` and ``verdict`` of the first rule that matches a URL.

    If no rule matches, the pattern is null and the verdict is ``default``. URLs are never
    truncated. A URL that is null or lacks ``://`` has an empty host and path.
    """
    globs = GlobSet([rule.glob() for rule in rules], _SEPARATOR)
    outcomes = struct_column(
        pattern=pa.array([None, *(rule.pattern for rule in rules)], pa.string()),
        verdict=pa.array([default, *(rule.verdict for rule in rules)]),
    )

    def match_rules(urls: pa.Array) -> pa.Array:
        return outcomes.take(globs.first_match(urls.to_pylist()) + 1)

    canonical = concat(lit("."), url_host(url), lit(_SEPARATOR), url_path(url))
    return make_batched_udf(match_rules, "pattern string, verdict string", MIB)(
        canonical
    )
