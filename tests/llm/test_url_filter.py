"""The URL filter: addresses taken apart, the longest rule, and what the classifier learns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saltmarsh.llm import url_filter

RULES = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow", "net/fr/": "block"}

# url -> host, path, rule
ADDRESSES = {
    "https://WWW.Shop.com/en/A?x=/b#c": ("www.shop.com", "/en/A", "www.shop.com/en/"),
    "http://m.shop.com/en/1": ("m.shop.com", "/en/1", "shop.com/en/"),
    "http://m.shop.com/EN/1": ("m.shop.com", "/EN/1", "com/"),
    "http://myshop.com/en/": ("myshop.com", "/en/", "com/"),
    "http://shop.com": ("shop.com", "", None),
    "http://a.net/fr/http://b.com/": ("a.net", "/fr/http://b.com/", "net/fr/"),
    "x://net/fr/": ("net", "/fr/", "net/fr/"),
    "http://Äb.org:80#/x": ("Äb.org:80", "", None),
    "http://a.org\n/b\nc": ("a.org\n", "/b\nc", None),
    "://?": ("", "", None),
    "www.shop.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


@pytest.fixture(scope="module")
def model(spark):
    # Addresses made up for the test.
    rows = [(f"http://{a}{sep}{b}.example/{n}", int(a in ("casino", "pills", "poker")))
            for n, sep in enumerate(("-", ".", "")) for a in ("casino", "pills", "poker", "garden", "school", "river")
            for b in ("news", "city", "home", "club", "today")]
    return url_filter.train(spark.createDataFrame(rows * 2 + [("http://x.example", None), (None, 0)], "url string, unwanted int"))


def test_addresses_and_rules(spark, model):
    pages = spark.createDataFrame(list(enumerate(ADDRESSES)), "page_id long, url string").withColumn("host", F.lit("other"))
    found = {r["page_id"]: r for r in url_filter.judge(pages, RULES, model).collect()}
    for n, want in enumerate(ADDRESSES.values()):
        row = found[n]
        assert (row["host"], row["path"], row["rule"]) == want
        assert row["verdict"] == (RULES[want[2]] if want[2] else "block" if row["score"] >= 0.5 else "allow")
    assert found[len(ADDRESSES) - 1]["score"] == 0


def test_unseen_addresses(spark, model):
    urls = ["https://casino-book.test/9", "https://www.bestpills.test/de/", "https://river-school.test/7", "https://garden.test/" + "a" * 100_000]
    pages = spark.createDataFrame([(n, u) for n, u in enumerate(urls)] + [(0, urls[0])], "page_id long, url string")
    found = sorted((r["page_id"], r["verdict"]) for r in url_filter.judge(pages, {}, model).collect())
    assert found == [(0, "block"), (0, "block"), (1, "block"), (2, "allow"), (3, "allow")]
    assert url_filter.judge(pages.limit(0), RULES, model).count() == 0


def test_without_both_labels_nothing_is_blocked(spark):
    labelled = spark.createDataFrame([("http://casino.example", 1)], "url string, unwanted int")
    assert url_filter.train(labelled) is None and url_filter.train(labelled.limit(0)) is None
    page = url_filter.judge(labelled.withColumn("page_id", F.lit(1)), {}, None).first()
    assert (page["verdict"], page["score"]) == ("allow", 0.0)
    with pytest.raises(ValueError):
        url_filter.train(labelled, max_rows=0)
