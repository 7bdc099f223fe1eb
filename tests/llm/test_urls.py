import pytest
from pyspark.sql import functions as F

from hazemart.llm.urls import (
    ALLOW,
    BLOCK,
    BlockedBloomFilter,
    UrlRule,
    canonical_url,
    filter_urls,
)
from tests.llm.corpus import collect_sorted
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_physical_plan,
    rows_of,
    new_session_with_settings,
)

CANONICAL_URL_CASES = {
    "HTTPS://me@WWW.Example.ORG.:443/a/./b/../C//index.html?z=1&utm_source=x&a=2#top": "example.org/a/C?a=2&z=1",
    "http://example.org": "example.org/",
    "http://example.org:8080/../%7Ea%2Fb%zz+%/?": "example.org:8080/~a%2Fb%zz+%",
    "http://É.example.org?x=/y": "É.example.org/?x=/y",
    "example.org/a": None,
    "file:///a": None,
}


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_numbered_urls_df(spark, *range_args, form="http://example.org/%d"):
    return spark.range(*range_args).select(
        "id", F.format_string(form, "id").alias("url")
    )


def test_canonical_urls(spark):
    canonical_df = make_pages_df(spark, CANONICAL_URL_CASES).withColumn(
        "url", canonical_url(F.col("url"))
    )
    assert [row.url for row in collect_sorted(canonical_df, "page_id")] == list(
        CANONICAL_URL_CASES.values()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter(
        make_numbered_urls_df(spark, 5000).select("url"), bits_per_key=12
    )
    matched_df = bloom.probe(
        make_numbered_urls_df(spark, 55_000), F.col("url"), "passes"
    ).filter("passes")
    assert (
        matched_df.filter("id < 5000").count() == 5000
        and 0 < matched_df.filter("id >= 5000").count() < 400
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_exact_join_removes_false_positives_of_undersized_bloom_filter(spark, settings):
    session = new_session_with_settings(spark, settings)
    blocklist_df = make_numbered_urls_df(
        session, 0, 3000, 3, form="https://www.example.org/%d/#top"
    )
    result_df = filter_urls(
        make_numbered_urls_df(session, 3000),
        blocklist_df.union(blocklist_df),
        bits_per_url=3,
    )
    assert rows_of(result_df, "id", "verdict") == [
        (n, ALLOW if n % 3 else BLOCK) for n in range(3000)
    ]
    assert (
        "ShuffledHashJoin" if settings else "BroadcastHashJoin"
    ) in get_physical_plan(result_df)


def test_size_capped_bloom_filter_gives_exact_results_and_probes_without_shuffle(spark):
    session = new_session_with_settings(spark, LARGE_DATA_SETTINGS)
    blocklist_df = make_numbered_urls_df(session, 0, 3000, 3).select("url")
    pages_df = make_numbered_urls_df(session, 3000)
    bloom = BlockedBloomFilter(blocklist_df, bits_per_key=12, max_bytes=256)
    assert bloom.blocks.count() == 4
    assert "hashpartitioning" not in get_physical_plan(
        bloom.probe(pages_df, F.col("url"), "passes")
    )
    result_df = filter_urls(pages_df, blocklist_df, max_filter_bytes=256)
    assert rows_of(result_df, "id", "listed") == [(n, n % 3 == 0) for n in range(3000)]


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "com"),
        UrlRule(BLOCK, "example.com", "/en/"),
        UrlRule(ALLOW, "www.example.com", "/en/"),
    ]
    expected = {
        "http://M.Example.com/en/1?q#f": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/bad": ("example.com", "/EN/bad", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "x?y://example.org/bad://z": ("example.org", "/bad://z", None, ALLOW),
        "http://example.org/bad": ("example.org", "/bad", None, BLOCK),
        "example.com/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = make_pages_df(
        spark, ["https://example.org/bad/", "http://example.com/EN/bad", None, "junk"]
    )
    rows = collect_sorted(
        filter_urls(make_pages_df(spark, expected), blocklist_df, rules), "page_id"
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        expected.values()
    )
