"""URL filters: allow and block rules for hosts and paths, looked up in a sorted digest array."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.digest_array import DigestArray, publish

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class RuleList(NamedTuple):
    """Published rules, and the maximum number of domain labels in any rule's host."""

    entries: DigestArray
    max_labels: int


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if null or missing `://`."""
    return _lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`. Empty if the URL is null or missing `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def publish_rules(rules: DataFrame) -> RuleList:
    """Make `rules` (host, path, verdict) available to the executors.

    A null or empty path matches every URL on the host. Rules without a host or verdict, or with a path that does not
    start with `/`, are dropped. If rules for the same host and path conflict, the block rule takes precedence.
    """
    host, path = F.col("host"), F.col("path")
    valid_rules = rules.select(
        _lower_ascii(host).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
        "verdict",
    ).filter(
        host.rlike("^[^/]+$")
        & path.rlike("^(/|$)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    # Each host entry stores the path lengths of its rules, so only those prefixes of a URL need to be looked up.
    host_and_rule_entries = F.array(
        F.struct(
            host.alias("key"),
            F.lit(None).alias("verdict"),
            F.length(path).alias("length"),
        ),
        F.struct(
            F.concat(host, path).alias("key"), "verdict", F.lit(None).alias("length")
        ),
    )
    entries = (
        valid_rules.select(F.inline(host_and_rule_entries))
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            F.collect_set("length").alias("path_lengths"),
        )
    )
    max_labels = valid_rules.agg(F.max(F.size(F.split(host, r"\.")))).first()[0]
    return RuleList(publish(entries), max_labels or 0)


def _match_longest_rules(
    rules: RuleList, hosts: Sequence[str], paths: Sequence[str]
) -> list[tuple[str, str] | None]:
    domains = [
        (row, ".".join(labels[start:]))
        for row, host in enumerate(hosts)
        for labels in [host.rsplit(".", rules.max_labels)]
        for start in range(len(labels))
    ]
    prefixes = [
        (row, domain, domain + paths[row][:length])
        for position, entry in rules.entries.find([domain for _, domain in domains])
        for row, domain in [domains[position]]
        for length in entry["path_lengths"]
        if length <= len(paths[row])
    ]
    prefixes.sort(key=lambda prefix: (len(prefix[2]), len(prefix[1])))
    matches_by_length = sorted(rules.entries.find([key for _, _, key in prefixes]))
    longest_by_row = {
        prefixes[position][0]: (entry["key"], entry["verdict"])
        for position, entry in matches_by_length
    }
    return [longest_by_row.get(row) for row in range(len(hosts))]


def match_longest_rule(rules: RuleList, host: Column, path: Column) -> Column:
    """Return the longest matching rule as a struct (rule, verdict), or null if none matches.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Ties are broken in
    favour of the longer host.
    """

    def look_up(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = _match_longest_rules(rules, hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    return F.arrow_udf(look_up, "rule string, verdict string")(host, path)


def classify_urls(
    pages: DataFrame, rules: RuleList, fallback: RuleList | None = None
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, fallback_rule) per row of `pages` (page_id, url), without a shuffle.

    The longest matching rule sets the verdict. If none matches, `fallback` (such as a shared blocklist) is applied in
    the same way, and URLs that match neither list are allowed. A null URL has an empty host and path and is allowed.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    host, path = F.col("host"), F.col("path")
    fallback_match = match_longest_rule(
        fallback or RuleList(DigestArray([]), 0), host, path
    )
    return (
        pages.select(
            "page_id",
            extract_host(F.col("url")).alias("host"),
            extract_path(F.col("url")).alias("path"),
        )
        .withColumns(
            {"own": match_longest_rule(rules, host, path), "listed": fallback_match}
        )
        .select(
            "page_id",
            "host",
            "path",
            "own.rule",
            F.coalesce("own.verdict", "listed.verdict", F.lit(ALLOW)).alias("verdict"),
            F.col("listed.rule").alias("fallback_rule"),
        )
    )
