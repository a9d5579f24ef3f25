import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from edgeloom.llm.bloom_cascade import BloomCascade
from edgeloom.llm.queries import URL_RULES
from edgeloom.llm.url_filter import RULE_SCHEMA, apply_url_rules
from edgeloom.sources.tables import create_summary_table
from tests.llm.corpus import sort_rows, create_documents_df

# All URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?x=/en/",
    "HTTP://WWW.Example.NET/en/a#b",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://badexample.net/en/",
    "http://example.net:80/en/",
    "http://user@a.example.com/de/",
    "http://net/",
    "http://internet/",
    "http://É.org/fr/\n?u=http://example.com/de/",
    "http://" + "a." * 5000 + "org/fr/" + "b/" * 5000,
]


def brute_force_url_filter(pages, rules):
    for id_, url in pages:
        match = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (match[1].encode().lower().decode(), match[2]) if match else ("", "")
        )
        matching_rules = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        yield id_, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def run_url_filter(spark, pages, rules):
    pages_df = create_documents_df(spark, pages, "page_id bigint, url string")
    return apply_url_rules(pages_df, create_summary_table(spark, rules, RULE_SCHEMA))


@pytest.mark.parametrize("rules", [URL_RULES, []])
@pytest.mark.parametrize("urls", [EDGE_CASE_URLS, []], ids=["odd", "empty"])
def test_url_filter_handles_edge_case_pages(spark, urls, rules):
    pages = [*enumerate(urls), *enumerate(urls), *((None, url) for url in urls)]
    assert sort_rows(run_url_filter(spark, pages, rules)) == sort_rows(
        brute_force_url_filter(pages, rules)
    )


def test_many_overlapping_and_conflicting_rules(spark):
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("abcd", repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y", "/y/"]
    rules = [
        tuple(map(rng.choice, (["allow", "block"], hosts, paths))) for _ in range(150)
    ]
    pages = list(enumerate(f"s://{host}{path}" for host in hosts for path in paths))
    assert sort_rows(run_url_filter(spark, pages, rules)) == sort_rows(
        brute_force_url_filter(pages, rules)
    )


def test_bloom_cascade_is_exact_and_compact(spark):
    all_keys_df = spark.range(100_000).selectExpr("string(id) AS key")
    is_member = F.expr("bigint(key) % 20 = 0")
    cascade = BloomCascade(all_keys_df.filter(is_member), all_keys_df)
    assert all_keys_df.filter(cascade.contains(F.col("key")) != is_member).isEmpty()
    assert len(cascade.levels) > 3 and cascade.n_bytes < 2 * 5000
    with pytest.raises(ValueError, match="more than"):
        BloomCascade(all_keys_df.filter(is_member), all_keys_df, max_bytes=100)


def test_url_filter_plan_has_no_python_udf_or_join(spark, capsys):
    run_url_filter(spark, list(enumerate(EDGE_CASE_URLS)), URL_RULES).explain()
    assert not re.search("Python|Arrow|Join", capsys.readouterr().out)


@pytest.mark.parametrize(
    "rule", [("deny", "a", "/"), ("block", None, "/"), ("block", "a", "x")]
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError, match="A rule needs"):
        run_url_filter(spark, [], [rule])
