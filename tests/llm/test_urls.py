"""Tests for URL filtering. All URLs, usernames and passwords are fake."""

import pytest
from pyspark.sql.functions import col, concat, lit

from epispark.llm.urls import (
    UrlRule,
    build_bloom_filter,
    canonical_url,
    classify_urls,
    probe_bloom_filter,
)
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    as_tuples,
    sort_rows,
    with_clashing_columns,
)

RULES = [
    UrlRule("allow", "test"),
    UrlRule("block", "shop.test", "/en/"),
    UrlRule("allow", "www.shop.test", "/en/"),
]


def make_url_df(spark, urls):
    return spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).coalesce(2)


def test_uses_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "x" * 100_000
    cases = {
        "https://A.Shop.TEST/en/X?q#f": (
            "a.shop.test",
            "/en/X",
            "shop.test/en/",
            "block",
            False,
        ),
        "http://www.shop.test/en/": (
            "www.shop.test",
            "/en/",
            "www.shop.test/en/",
            "allow",
            True,
        ),
        "http://workshop.test/en/": ("workshop.test", "/en/", "test/", "allow", False),
        "http://shop.test?to=http://x/en/": ("shop.test", "", None, "allow", False),
        "http://É.example/bad#top": ("É.example", "/bad", None, "block", True),
        f"http://a.example{long_path}": ("a.example", long_path, None, "block", True),
        f"http://a.example{long_path}y": (
            "a.example",
            f"{long_path}y",
            None,
            "allow",
            False,
        ),
        **dict.fromkeys(("shop.test/en/", "", None), ("", "", None, "allow", False)),
    }
    entries = [
        "https://shop.test/en",
        "ftp://É.example/bad/",
        f"http://a.example{long_path}",
        None,
        "",
    ]
    blocklist = make_url_df(spark, entries * 2)
    pages = with_clashing_columns(make_url_df(spark, list(cases) * 2)).withColumn(
        "verdict", lit(1)
    )
    classified = classify_urls(pages, with_clashing_columns(blocklist), RULES)
    expected = [(url, *outcome) for url, outcome in cases.items()]
    assert as_tuples(
        classified, "url", "host", "path", "rule", "verdict", "listed"
    ) == sort_rows(expected * 2)
    assert set(CLASHING_COLUMNS) < set(classified.columns)


def test_canonical_url_normalizes_variants(spark):
    cases = {
        "HTTPS://user:secret@WWW.Site.example.:443/A/?b=2&utm_source=x&a=1&#top": "site.example/A?a=1&b=2",
        "http://site.example/?ref=feed": "site.example",
        "http://site.example:8080/a?referee=1": "site.example:8080/a?referee=1",
        "http://wwwsite.example/#x?y": "wwwsite.example",
        "file:///etc/motd": None,
    }
    assert (
        dict(
            make_url_df(spark, cases).select("url", canonical_url(col("url"))).collect()
        )
        == cases
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).withColumn("key", concat(lit("site.example/"), "id"))
    n_blocks = 10_000 * 12 // 512
    hits = probe_bloom_filter(
        keys, build_bloom_filter(keys.where("id < 10000"), n_blocks), n_blocks
    ).where("possible_hit")
    assert (
        hits.where("id < 10000").count() == 10_000
        and 0 < hits.where("id >= 10000").count() < 300
    )


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_bloom_false_positives_and_hot_key_do_not_affect_verdicts(
    spark, at_scale, max_filter_bytes
):
    urls = [f"https://site.example/{i}" for i in (*range(1_000), *[4] * 500)]
    classified = classify_urls(
        make_url_df(spark, urls),
        make_url_df(spark, urls[::2]),
        max_filter_bytes=max_filter_bytes,
    )
    assert as_tuples(classified, "page_id", "listed") == [
        (n, n % 2 == 0 or n >= 1_000) for n in range(1_500)
    ]


def test_handles_empty_pages_or_blocklist(spark):
    single_url_df = make_url_df(spark, ["https://site.example/"])
    empty_df = make_url_df(spark, [])
    assert as_tuples(classify_urls(single_url_df, empty_df), "verdict") == [("allow",)]
    assert classify_urls(empty_df, single_url_df).collect() == []
