"""Tests for URL rules against brute force, and for hash collisions in the digest array. All URLs are synthetic."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import in_order, table, collect_sorted_tuples
from tillwatch.llm import digest_array, queries
from tillwatch.llm.queries_sql import URL_VERDICTS
from tillwatch.llm.urls import classify_urls, publish_rules

RULE_SCHEMA = "h string, path string, verdict string"
PAGE_SCHEMA = "page_id long, url string"


def publish_test_rules(spark, rules):
    return publish_rules(
        table(spark, rules, RULE_SCHEMA).drop("host").withColumnRenamed("h", "host")
    )


def test_probe_resolves_digest_collisions_by_key():
    segment = pa.record_batch({"key": ["a", "b", "c", "d"], "digest": [-5, 7, 7, 9]})
    matches = digest_array.probe(
        segment, np.array([7, 7, 8, -5, 10]), pa.array(["c", "x", "d", "a", "d"])
    )
    assert [(position, entry["key"]) for position, entry in matches] == [
        (0, "c"),
        (3, "a"),
    ]


def test_publish_raises_when_max_key_bytes_is_exceeded(spark):
    with pytest.raises(ValueError):
        digest_array.publish(
            table(spark, [("k" * 100,)], "key string"), max_key_bytes=99
        )


def test_longest_matching_rule_applies_across_segments(spark, monkeypatch):
    monkeypatch.setattr(digest_array, "_SEGMENT_BYTES", 1000)
    rng = random.Random(0)

    def make_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_parts)))
        return (
            host,
            ("/" + "".join(rng.choices("xü/", k=max_parts)))[
                : rng.randint(0, max_parts + 1)
            ],
        )

    rules = [
        (*make_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    addresses = [make_host_and_path(5) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matches = [
            (len(h + p), len(h), v, h + p)
            for h, p, v in host_rules
            if path.startswith(p)
        ]
        *_, verdict, rule = max(matches, default=("allow", None))
        expected.append((page_id, host, path, rule, verdict, None))
    pages = table(
        spark,
        [(i, f"http://{host}{path}?q=/x") for i, (host, path) in enumerate(addresses)],
        PAGE_SCHEMA,
    )
    invalid_rules = [
        (None, "/", "block"),
        ("a", "b", "block"),
        ("b", "/", None),
        ("", "", "block"),
    ]
    assert collect_sorted_tuples(
        classify_urls(pages, publish_test_rules(spark, rules + invalid_rules))
    ) == in_order(expected)


def test_verdicts_match_reference_sql_on_sample_and_edge_case_urls(
    spark, sample_data, tmp_path
):
    edge_cases = [
        None,
        "",
        "net/",
        "://",
        "HTTP://WWW.Example.NET/en/X#y",
        "http://a.net",
        "http://a.net?/",
        "x://planet/",
    ]
    edge_cases += ["http://a.net:80/", "http://É.org/fr/\n", "a?u=b://example.com/de/"]
    edge_cases += [f"http://{'a.' * 50_000}net/{'p' * 50_000}"]
    edge_cases += ["http://m.spam-farm.example.org", "http://spam-farm.example.org/fr/"]
    sample = pq.read_table(
        sample_data / "sf0.01" / "pages.parquet", columns=["page_id", "url"]
    )
    pages = pa.concat_tables(
        [
            sample,
            pa.table([range(-len(edge_cases), 0), edge_cases], schema=sample.schema),
        ]
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    expected = duckdb.connect().register("pages", pages).sql(URL_VERDICTS).fetchall()
    assert collect_sorted_tuples(
        queries.url_verdicts(spark, str(tmp_path))
    ) == in_order(expected)


def test_handles_empty_rules_empty_pages_and_duplicate_rows(spark):
    empty_rules = publish_test_rules(spark, [])
    assert classify_urls(table(spark, [], PAGE_SCHEMA), empty_rules).collect() == []
    duplicates = [(None, "http://a.net/")] * 2
    assert (
        collect_sorted_tuples(
            classify_urls(table(spark, duplicates, PAGE_SCHEMA), empty_rules)
        )
        == [(None, "a.net", "/", None, "allow", None)] * 2
    )
