"""Url rules and beta-binomial shrinkage on worked rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from permitflow.llm.host_reputation import LEAST_PRIOR, MOST_PRIOR, UrlRule, filter_urls, fitted_prior, host_reputation, page_outcomes, public_suffix, registered_domain

RULES = [UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"), UrlRule("example.com", "/de/", "block")]


def test_rules_and_parts(spark):
    urls = {
        "HTTP://WWW.Example.NET/en/1?x#y": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/fr": ("example.net", "/fr", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://a.example.com/de/x://y": ("a.example.com", "/de/x://y", "example.com/de/", "block"),
        "x.net?u=http://b.com/": ("b.com", "/", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, host string")
    none = host_reputation(spark.createDataFrame([], "host string, bad boolean"))
    rows = filter_urls(pages, none, RULES).collect()
    assert {r.id: (r.host, r.path, r.rule, r.verdict) for r in rows} == dict(enumerate(urls.values()))


def test_few_pages_lean_on_the_domain(spark):
    rows = [("bad.x.com", True)] * 60 + [("new.x.com", True)] + [("good.y.com", False)] * 40 + [("one.y.com", True), (None, True), ("z.com", None)]
    rates = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert set(rates) == {"bad.x.com", "new.x.com", "good.y.com", "one.y.com"}
    new = rates["new.x.com"]
    assert LEAST_PRIOR <= new.prior_pages <= MOST_PRIOR and new.overall_rate == pytest.approx(63 / 104)
    assert new.bad_rate == pytest.approx((1 + new.prior_pages * new.domain_rate) / (1 + new.prior_pages))
    assert rates["one.y.com"].bad_rate < 0.3 < 0.9 < rates["bad.x.com"].bad_rate
    assert all(0 <= r.bad_floor < r.bad_rate for r in rates.values())


@pytest.mark.parametrize("prior", [3.0, 40.0])
def test_the_prior_is_found_again(spark, prior):
    """Rates drawn around 0.3 with a known prior, 30 pages a host."""
    draw = np.random.default_rng(7)
    bad = draw.binomial(30, draw.beta(0.3 * prior, 0.7 * prior, 4000)).tolist()
    groups = spark.createDataFrame([(b, 30, 0.3) for b in bad], "bad long, pages long, above double")
    assert fitted_prior(groups, "bad", "pages", "above") == pytest.approx(prior, rel=0.15)


def test_domains_and_suffixes(spark):
    want = {
        "a.b.co.uk": ("b.co.uk", "co.uk"),
        "www.x.com:8080": ("x.com", "com"),
        "me@www.x.com.": ("x.com", "com"),
        "one.github.io": ("one.github.io", "github.io"),
        "t.co": ("t.co", "co"),
        "co.uk": ("co.uk", "co.uk"),
        "10.0.0.7:80": ("10.0.0.7", ""),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    rows = spark.createDataFrame([(h,) for h in want], "host string").select("host", registered_domain(F.col("host")), public_suffix(F.col("host")))
    assert {r[0]: (r[1], r[2]) for r in rows.collect()} == want


def test_hosts_without_labelled_pages_lean_on_the_nearest_level(spark):
    rows = [(f"h{i % 9}.bad.com", True) for i in range(300)] + [("good.com", False)] * 900 + [("a.worse.xyz", True)] * 200
    known = host_reputation(spark.createDataFrame(rows, "host string, bad boolean"))
    hosts = {"new.bad.com": "block", "bad.com": "block", "new.good.com": "allow", "other.com": "allow", "other.xyz": "block", "other.org": "allow"}
    pages = spark.createDataFrame([(h, f"http://{h}/x") for h in hosts] + [(None, None)], "page_id string, url string")
    found = {r.id: r for r in filter_urls(pages, known, []).collect()}
    assert {h: r.verdict for h, r in found.items()} == hosts | {None: "allow"}
    assert found["other.org"].bad_rate == pytest.approx(501 / 1402) and found[None].bad_rate is None


def test_pages_take_the_labels_of_their_text(spark, documents):
    docs = documents([(1, "Good  text\nhere & there"), (2, "Bad text"), (3, None), (4, "Bad text")])
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (4, 0, 0), (3, 0, 0)], "doc_id long, quality int, toxic int")
    page = lambda text: f"<nav>x</nav><article><h1>Title</h1><p>{text}</p></article><footer>f</footer>"
    pages = spark.createDataFrame([("http://a.com/", page("Good text<br>here &amp; there")), ("http://b.com/", page("Bad text")), (None, page("Bad text")), ("http://c.com", None)], "url string, html string")
    assert sorted(tuple(r) for r in page_outcomes(pages, docs, labels).collect()) == [("a.com", False), ("b.com", True)]
