"""Approximate statistics, sampling, record linking and imputation, checked against exact or
brute-force answers."""

from __future__ import annotations

import math
import re
from bisect import bisect_right

import duckdb

from curata import jobs, tables
from curata.operators import analytics, clusters, impute
from tests.records import frame, record


def test_quantiles_are_actual_values_within_rank_error(spark, small_dir):
    curated = jobs.clean_and_split_first_line(spark, small_dir)
    got = analytics.floor_area_quantiles(curated).collect()
    by_route = {}
    for r in curated.select("route", "total_floor_area").collect():
        a = r.total_floor_area
        if a is not None and not math.isnan(a) and not math.isinf(a):
            by_route.setdefault(r.route, []).append(a)
    assert {(r.route, r.p) for r in got} == {(route, p) for route in by_route for p in analytics.PERCENTILES}
    for r in got:
        values = sorted(by_route[r.route])
        assert r.floor_area in values
        share = bisect_right(values, r.floor_area) / len(values)
        low = (bisect_right(values, r.floor_area) - values.count(r.floor_area)) / len(values)
        assert low - 0.01 <= r.p <= share + 0.01


def test_distinct_estimates(spark, small_dir):
    got = {r.administrative_area: r.distinct_uprns for r in jobs.approx_distinct_uprn_per_area(spark, small_dir).collect()}
    exact = dict(
        duckdb.sql(
            f"select administrative_area, count(distinct uprn) from '{small_dir}/cert_rows.parquet' "
            "where uprn <> '' group by 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for area, n in exact.items():
        if n < 100:
            assert got[area] == n, area
        else:
            assert abs(got[area] - n) <= 0.05 * n, area


def test_sample_size_and_rows(spark, small_dir):
    rows = tables.records(spark, small_dir)
    n = rows.count()
    sample = jobs.qa_sample_per_source(spark, small_dir)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
    assert sample.select("object_key", "row_no").distinct().count() == k
    assert sample.join(rows, ["object_key", "row_no"], "left_anti").count() == 0


def _brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for key, row_no, uprn, address, postcode in rows:
        node = (key.encode(), row_no)
        parent.setdefault(node, node)
        links = []
        if uprn is not None:
            t = uprn.strip()
            if re.fullmatch("[0-9]+", t) and t.lstrip("0"):
                links.append("u" + t.lstrip("0"))
        if address is not None and postcode is not None:
            a = re.sub(r"\s+", " ", address.strip()).upper()
            p = re.sub(r"\s+", "", postcode).upper()
            if a and p:
                links.append("a" + a + "|" + p)
        for link in links:
            if link in owner:
                ra, rb = find(node), find(owner[link])
                parent[max(ra, rb)] = min(ra, rb)
            else:
                owner[link] = node
    return {(k.decode(), r): (find((k, r))[0].decode(), find((k, r))[1]) for (k, r) in parent}


def test_clusters_on_small_rows(spark):
    rows = [
        ("b.csv", 1, "00123", "1 High St", "AB1 2CD"),
        ("a.csv", 5, "123 ", None, None),
        ("c.csv", 2, None, "1  high st", "ab12cd"),
        ("c.csv", 3, "999", "1 HIGH ST", ""),
        ("d.csv", 1, "000", "2 Low Rd", "ZZ1 1ZZ"),
        ("d.csv", 2, "", "2 low rd ", "zz1 1zz"),
        ("e.csv", 1, None, None, None),
        ("f.csv", 1, "999", None, None),
    ]
    df = frame(spark, [record(k, r, uprn=u, address=a, postcode=p) for k, r, u, a, p in rows])
    got = {(r.object_key, r.row_no): (r.cluster_object_key, r.cluster_row_no) for r in clusters.address_clusters(df).collect()}
    assert got == _brute_clusters(rows)
    assert got[("c.csv", 2)] == ("a.csv", 5)
    assert got[("f.csv", 1)] == ("c.csv", 3)
    assert got[("e.csv", 1)] == ("e.csv", 1)


def test_clusters_match_brute_force_on_odd_tables(spark, odd_dir):
    rows = duckdb.sql(f"select object_key, row_no, uprn, address, postcode from '{odd_dir}/cert_rows.parquet'").fetchall()
    got = {(r.object_key, r.row_no): (r.cluster_object_key, r.cluster_row_no) for r in jobs.uprn_address_clusters(spark, odd_dir).collect()}
    assert got == _brute_clusters(rows)


def test_property_type_model_quality(spark, small_dir):
    rows = tables.records(spark, small_dir)
    fitted = impute.fit_property_type(rows)
    assert fitted.holdout_rows > 0 and fitted.holdout_quality >= 0.65
    predicted = impute.predict_property_type(fitted, rows)
    assert predicted.count() == rows.count()
    assert {r.predicted_type for r in predicted.select("predicted_type").distinct().collect()} <= set(impute.PROPERTY_TYPES)


def test_floor_area_model_quality(spark, small_dir):
    rows = tables.records(spark, small_dir)
    fitted = impute.fit_floor_area(rows)
    assert fitted.holdout_rows > 0 and fitted.holdout_quality <= 0.30
    # Trees weigh each number of each record, so these must not grow with the words and codes.
    assert fitted.model.stages[-1].numFeatures == 10
    predicted = impute.predict_floor_area(fitted, rows)
    missing = duckdb.sql(
        f"select count(*) from '{small_dir}/cert_rows.parquet' where total_floor_area is null "
        "or total_floor_area = '' or not regexp_full_match(regexp_replace(total_floor_area, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
        "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|(?i)[+-]?(nan|inf|infinity)')"
    ).fetchall()[0][0]
    assert predicted.count() == missing
    assert predicted.filter("predicted_area <= 0 or predicted_area is null").count() == 0


def test_clusters_settle_fast_on_long_chains(spark):
    # A chain of records linked alternately by reference and by address, made up for this test.
    n = 600
    rows = []
    for i in range(n):
        uprn = str(i // 2 + 1)
        address = f"{(i + 1) // 2} Chain Road"
        rows.append((f"k{i:05d}.csv", 1, uprn, address, "AB1 2CD"))
    df = frame(spark, [record(k, r, uprn=u, address=a, postcode=p) for k, r, u, a, p in rows])
    got = {(r.object_key, r.row_no): (r.cluster_object_key, r.cluster_row_no)
           for r in clusters.address_clusters(df, max_rounds=30).collect()}
    assert got == _brute_clusters(rows)
    assert set(got.values()) == {("k00000.csv", 1)}


def test_records_whose_keys_agree_need_no_rounds(spark, monkeypatch):
    links, settle = [], clusters.connected_labels

    def count(edges, *args):
        links.append(edges.count())
        return settle(edges, *args)

    monkeypatch.setattr(clusters, "connected_labels", count)
    rows = [(f"{k}.csv", i, str(i + 1), f"{i} Long Road", "AB1 2CD") for k in "abc" for i in range(5)]
    df = frame(spark, [record(k, r, uprn=u, address=a, postcode=p) for k, r, u, a, p in rows])
    got = {(r.object_key, r.row_no): (r.cluster_object_key, r.cluster_row_no) for r in clusters.address_clusters(df).collect()}
    assert got == _brute_clusters(rows) and links == [0]
