"""Allow or block web pages by URL."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)

from wattledger.llm.arrays import make_text_udf
from wattledger.llm.columns import ascii_lower, nested_literal, let, columns_except
from wattledger.llm.globs import GlobSet, escape

# The masks take 64 bytes per byte of pattern, and every task gets a copy.
MAX_PATTERN_BYTES = 200_000

# Captures host, path and query.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class UrlRule(NamedTuple):
    """A verdict, 'allow' or 'block', for URLs that match any of the glob patterns."""

    name: str
    verdict: str
    patterns: tuple[str, ...]


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule that matches the prefix `path` on a host and all its subdomains."""
    if not path.startswith("/"):
        raise ValueError("a path starts with a slash")
    prefix = escape(host + path)
    return UrlRule(host + path, verdict, (f"{prefix}**", f"*.{prefix}**"))


def _host_keyword_patterns(*keywords: str) -> tuple[str, ...]:
    """Build patterns for hosts that contain any of the keywords, delimited by dots or hyphens."""
    return tuple(
        f"{a}{word}{b}*/**" for word in keywords for a in ("", "*.", "*-") for b in ".-"
    )


# Site and page categories that rarely contain useful training text.
DEFAULT_RULES = (
    UrlRule(
        "gambling",
        "block",
        ("*casino*/**", *_host_keyword_patterns("bets", "betting", "poker")),
    ),
    UrlRule(
        "adult",
        "block",
        ("*porn*/**", "*.xxx/**", *_host_keyword_patterns("adult", "xxx")),
    ),
    UrlRule(
        "pharmacy spam", "block", ("*viagra*/**", *_host_keyword_patterns("pills"))
    ),
    UrlRule("link farm", "block", _host_keyword_patterns("spam", "backlinks")),
    UrlRule("advertising", "block", _host_keyword_patterns("ads", "adserver")),
    UrlRule(
        "account page",
        "block",
        ("**/wp-admin/**", "**/login", "**/login\\?**", "**/cart"),
    ),
    UrlRule("session link", "block", ("**sessionid=**", "**phpsessid=**")),
    UrlRule("download", "block", ("*/**.exe", "*/**.apk", "*/**.zip", "*/**.mp?")),
)


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[UrlRule] = (),
    rules: Sequence[UrlRule] = DEFAULT_RULES,
) -> DataFrame:
    """Add `host`, `path`, `canonical_url`, `site_rule`, `glob_rule` and `verdict` for each `url`.

    `site_rules` are matched against the host and path before canonicalization, and the match with
    the longest name takes precedence. If none match, the first of `rules` to match the canonical
    URL applies. Unmatched pages are allowed. A URL that is null or lacks `://` gets an empty host,
    path and canonical form. Rows are classified independently, with no deduplication or shuffle.
    """
    spark = pages.sparkSession
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = ascii_lower(host)
    canonical = when(url.contains("://"), canonical_url(host, path, query)).otherwise(
        ""
    )
    sorted_site_rules = sorted(site_rules, key=lambda rule: -len(rule.name))
    site_match = _build_rule_matcher(spark, sorted_site_rules)(concat(host, path))
    glob_match = _build_rule_matcher(spark, rules)(canonical)
    new_columns = {
        "host": host,
        "path": path,
        "canonical_url": canonical,
        "site_rule": site_match["name"],
        "glob_rule": glob_match["name"],
        "verdict": coalesce(site_match["verdict"], glob_match["verdict"], lit("allow")),
    }
    return pages.select(
        *columns_except(pages, new_columns),
        *[x.alias(name) for name, x in new_columns.items()],
    )


def canonical_url(host: Column, path: Column, query: Column) -> Column:
    """Normalize a URL to lowercase `host/path?query`, so that variants cannot bypass the rules.

    Drops the scheme, user info, port, trailing dot and fragment, decodes percent escapes where they
    are all valid, and removes empty and `.` segments from the path.
    """
    bare_host = regexp_replace(host, r"(?s)^.*@|\.?(?::\d*+)?\z", "")
    clean_path = regexp_replace(
        concat(lit("/"), _percent_decode(path)), r"/\.?(?=/)", ""
    )
    return lower(concat(bare_host, clean_path, _percent_decode(query)))


def _percent_decode(text: Column) -> Column:
    def decode(escaped: Column) -> Column:
        return coalesce(try_url_decode(replace(escaped, lit("+"), lit("%2B"))), escaped)

    return let(text, decode)


def _build_rule_matcher(
    spark: SparkSession, rules: Sequence[UrlRule]
) -> Callable[[Column], Column]:
    """Build a column function that returns the first matching rule's name and verdict, or null."""
    patterns = [pattern for rule in rules for pattern in rule.patterns]
    if sum(len(pattern.encode()) + 1 for pattern in patterns) > MAX_PATTERN_BYTES:
        raise ValueError(f"the patterns may hold {MAX_PATTERN_BYTES} bytes at most")
    if not {rule.verdict for rule in rules} <= {"allow", "block"}:
        raise ValueError("a verdict is 'allow' or 'block'")
    # The final catch-all pattern maps to an out-of-range index, so unmatched URLs get null.
    globs = GlobSet([*patterns, "**"])
    rule_indices = np.array(
        [*(i for i, rule in enumerate(rules) for _ in rule.patterns), len(rules)]
    )

    def find_first_match(texts: pa.Array) -> pa.Array:
        return pa.array(rule_indices[globs.matches(texts).argmax(1)], pa.int32())

    rule_records = [{"name": rule.name, "verdict": rule.verdict} for rule in rules]
    rule_lookup = nested_literal(
        rule_records, "array<struct<name: string, verdict: string>>"
    )
    return lambda text: get(
        rule_lookup, make_text_udf(spark, find_first_match, "int")(text)
    )
