"""Test URL rules against plain string matching, and the model on held-out URLs. Hosts are fake."""

import re

import pytest
from pyspark.sql.functions import col, lit

from ledgerfold.llm.queries import URL_RULES
from ledgerfold.llm.url_filter import classify_urls, starter_labels, train_url_model
from tests.llm.support import collect_sorted_by_id
from tests.support import make_df, physical_plan, query, collect_values

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "http://EXAMPLE.com/en/",
    "http://example.com/EN/",
    "http://badexample.com/en/",
    "http://a.www.example.com/en/1?x=/es/#/fr/",
    "http://example.net?next=http://example.net/es/",
    "http://example.net:80/es/",
    "http://É.Example.NET/fr/\nsecond line",
    "https://" + "a." * 20_000 + "net/es/" + "b" * 50_000,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(starter_labels(spark))


def make_pages(spark, urls):
    return make_df(spark, "page_id long, url string", *enumerate(urls))


def test_uses_longest_matching_rule_and_falls_back_to_model(spark, sample_dir, model):
    urls = (
        query(sample_dir, "SELECT url FROM pages")["url"].to_pylist() + EDGE_CASE_URLS
    )

    rows = collect_sorted_by_id(
        classify_urls(make_pages(spark, urls), model, URL_RULES), "page_id"
    )

    for url, row in zip(urls, rows, strict=True):
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        model_decision = None, "block" if row["block_probability"] >= 0.5 else "allow"
        decision = max(
            matching_rules, key=lambda match: len(match[0]), default=model_decision
        )
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            host,
            path,
            *decision,
        )


def test_model_classifies_unseen_hosts(spark, model):
    blocked = """
        grand-casino.example.org/slots instant-pills.example.net/pharmacy pop-ads.example.com/click
        top-bets.example.net/bonus xxx-cams.example.org/ backlinks-farm.example.com/seo
        claim-prize.example.net/winner keygen-crack.example.org/ poker-jackpot.example.com/en/1
        cheap-replica.example.org/watches
    """.split()
    allowed = """
        village-archive.example.org/maps chemistry.example.net/lectures/4
        ferry-times.example.net/en/77 knitting.example.org/patterns zeitung.example.com/de/kultur
        manual.example.org/chapter-2.html observatory.example.net/ bakery.example.com/bread
        court-records.example.org/2020 orchestra.example.com/season
    """.split()

    classified = classify_urls(
        make_pages(spark, [f"https://{url}" for url in blocked + allowed]), model
    )

    is_correct = (col("verdict") == "block") == (col("page_id") < len(blocked))
    assert sum(collect_values(classified, is_correct)) >= 0.9 * len(blocked + allowed)


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark, model):
    pages = make_df(
        spark, "page_id long, url string", *[(None, "http://a.example.com/")] * 2
    )
    columns = "host path rule verdict features hashed ngrams probability prediction decision".split()
    with_collisions = pages.withColumns(dict.fromkeys(columns, lit("clash")))

    classified = classify_urls(with_collisions, model, URL_RULES)

    assert classified.collect() == [classify_urls(pages, model, URL_RULES).first()] * 2
    assert classify_urls(with_collisions.limit(0), model).count() == 0
    assert not re.search("Python|Exchange", physical_plan(classified))


def test_training_requires_both_classes(spark):
    rows = [
        ("http://a.example.org/", "allow"),
        (None, "block"),
        ("http://b.example.org/", None),
    ]

    with pytest.raises(ValueError, match="both"):
        train_url_model(make_df(spark, "url string, verdict string", *rows))
