"""Tests for URL rules against a brute-force check of every rule on every URL. All URLs are synthetic."""

import hashlib
import random
from itertools import count

import pytest

from tests.llm.support import table, with_extra_columns, write_corpus
from tests.support import rows_of
from tillhouse.llm import jobs
from tillhouse.llm.urls import classify_urls, build_url_rules

RULES_SCHEMA = "host string, path string, verdict string"


def test_matches_brute_force_with_many_rules(spark, at_both_scales):
    rng = random.Random(1)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randrange(max_parts)))

    rules = [
        (*generate_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    urls = [generate_host_and_path(6) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(h + p), verdict, len(h), h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        expected.append((page_id, host, path, rule, verdict))
    pages = table(
        spark, "pages", [(n, f"http://{h}{p}?q") for n, (h, p) in enumerate(urls)]
    )
    classified_df = classify_urls(
        pages, spark.createDataFrame(rules, RULES_SCHEMA), default="block"
    )
    assert rows_of(classified_df) == expected


def test_standard_policy_handles_edge_case_urls(spark, tmp_path):
    cases = [
        (
            "http://W.Example.ORG/en/12#x",
            "w.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://example.org?next=/es/", "example.org", "", None, "allow"),
        ("x://É.com/de/\n?u=http://y.org/", "É.com", "/de/\n", "com/de/", "block"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "://com/fr/" + "x" * 100_000,
            "com",
            "/fr/" + "x" * 100_000,
            "com/fr/",
            "allow",
        ),
        ("file:///org/", "", "/org/", None, "allow"),
        *[(url, "", "", None, "allow") for url in ("example.org/es/", "", None)],
    ]
    data_dir = write_corpus(
        tmp_path, pages=[(n, case[0]) for n, case in enumerate(cases)]
    )
    assert rows_of(jobs.url_verdicts(spark, data_dir)) == [
        (n, *c[1:]) for n, c in enumerate(cases)
    ]


def test_handles_edge_case_pages_and_rules(spark):
    rows = [
        (None, "http://a.net"),
        (1, "http://a.net"),
        (1, "http://a.net"),
        (1, "http://b.io/"),
    ]
    pages = with_extra_columns(table(spark, "pages", rows), "host", "rule", "prefix")
    rules = [
        ("NET", None, "block"),
        ("net", "", "allow"),
        (None, "/", "block"),
        ("io", "/", None),
    ]
    classified_df = classify_urls(
        pages, spark.createDataFrame(rules * 2, RULES_SCHEMA)
    ).select("page_id", "verdict")
    assert rows_of(classified_df) == [
        (None, "block"),
        (1, "allow"),
        (1, "block"),
        (1, "block"),
    ]
    default_verdicts_df = classify_urls(pages, build_url_rules(spark, [], []))
    assert {row.verdict for row in default_verdicts_df.collect()} == {"allow"}
    with pytest.raises(ValueError, match="a rule may have"):
        classify_urls(pages, build_url_rules(spark, ["net/" + "x" * 9000], []))


def find_hash_prefix_collision():
    hosts_by_prefix = {}
    for host in (f"host{number}.test" for number in count()):
        first_host = hosts_by_prefix.setdefault(
            hashlib.sha256(f"{host}/".encode()).digest()[:4], host
        )
        if first_host != host:
            return host, first_host


def test_full_digest_resolves_hash_prefix_collision(spark):
    hosts = find_hash_prefix_collision()
    pages = table(
        spark, "pages", [(n, f"http://{host}/") for n, host in enumerate(hosts)]
    )
    classified_df = classify_urls(pages, build_url_rules(spark, [], [f"{hosts[0]}/"]))
    assert rows_of(classified_df.select("page_id", "verdict")) == [
        (0, "block"),
        (1, "allow"),
    ]
