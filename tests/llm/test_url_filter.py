"""URL rules, by expected verdicts written by hand and by a search of every rule."""

from __future__ import annotations

import duckdb
import numpy as np

from curata.llm import jobs
from curata.llm.url_filter import judge_urls

RULES = [
    ("com", "/", "allow"), ("Shop.com", "/sale", "block"), ("a.shop.com", "/sal", "allow"), ("net", "", "block"), ("x.net", "/é/", "allow"),
    ("x.net", "/é/", "block"), (None, "/", "block"), ("org", None, "block"), ("", "/", "block"), ("org", "/", None),
]
EXPECTED = [
    ("http://shop.com/sale/1?x=/a", "shop.com", "/sale/1", "shop.com/sale", "block"),
    ("HTTP://WWW.SHOP.COM/sales#top", "www.shop.com", "/sales", "shop.com/sale", "block"),
    ("http://a.shop.com/sale", "a.shop.com", "/sale", "a.shop.com/sal", "allow"),
    ("http://myshop.com/sale", "myshop.com", "/sale", "com/", "allow"),
    ("http://shop.com/SALE", "shop.com", "/SALE", "com/", "allow"),
    ("http://shop.com", "shop.com", "", None, "review"),
    ("http://shop.com?/sale", "shop.com", "", None, "review"),
    ("http://x.net", "x.net", "", "net", "block"),
    ("http://x.net/é/\n2", "x.net", "/é/\n2", "x.net/é/", "block"),
    ("http://x.org/", "x.org", "/", None, "review"),
    ("http://com:80/", "com:80", "/", None, "review"),
    ("com/", "", "", None, "review"),
    ("://", "", "", None, "review"),
    ("", "", "", None, "review"),
    (None, "", "", None, "review"),
    (f"http://{'a.' * 3000}com/{'b/' * 3000}", f"{'a.' * 3000}com", f"/{'b/' * 3000}", "com/", "allow"),
]


def test_longest_fitting_rule_gives_the_verdict(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    # The column "host" is replaced, "key" and "keys" are kept; every row is there twice.
    pages = spark.createDataFrame([(e[0], "old", i, "k") for i, e in enumerate(EXPECTED)] * 2, "url string, host string, key int, keys string")
    got = judge_urls(pages, rules, otherwise="review")
    assert got.columns == ["url", "key", "keys", "host", "path", "rule", "verdict"]
    assert sorted((r.key, r.url, *r[3:]) for r in got.collect()) == sorted([(i, *e) for i, e in enumerate(EXPECTED)] * 2, key=lambda x: x[0])
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.where("false")).collect()} == {"allow"}


def test_many_rules_equal_a_search_of_each(spark):
    rng = np.random.default_rng(3)
    name = lambda: ".".join(rng.choice(["a", "b", "c"], rng.integers(1, 4)))
    path = lambda: "/" + "".join(rng.choice(["x", "y", "/"], rng.integers(0, 5)))
    rules = {(name(), path()): str(rng.choice(["allow", "block"])) for _ in range(400)}
    urls = [(name(), path()) for _ in range(1500)]
    listed = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, f"http://{h}{p}") for i, (h, p) in enumerate(urls)], "page_id int, url string")
    for r in judge_urls(pages, listed, otherwise="none").collect():
        h, p = urls[r.page_id]
        fits = [(len(a + b), len(a), a + b, v) for (a, b), v in rules.items() if f".{h}".endswith(f".{a}") and p.startswith(b)]
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "none"))


def test_page_verdicts_equal_the_reference_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
        key = lambda row: tuple(str(x) for x in row)
        assert sorted(map(tuple, jobs.page_verdicts(spark, folder).collect()), key=key) == sorted(con.sql(jobs.PAGE_VERDICTS_SQL).fetchall(), key=key)


def test_pages_are_judged_without_python_workers(spark, small_dir):
    plan = jobs.page_verdicts(spark, small_dir)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "InArrow", "InPandas", "ExistingRDD", "CartesianProduct"))
