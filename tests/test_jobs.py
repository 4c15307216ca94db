"""Whole jobs: exports read back, JSON records parsed back, held-out accuracy
of the forest, and the ingest report."""

import json
import math
import os

import pandas as pd
from pyspark.sql import functions as F

from inciscreen.operators import features as feat
from inciscreen.operators import models
from inciscreen.plans import ingest, modelling, reporting, screening
from inciscreen.settings import output_root
from inciscreen.sources import sinks


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def test_screen_and_publish_exports_read_back(spark, sf0001):
    counts = {r.catalog: r for r in screening.screen_and_publish(spark, sf0001).collect()}
    root = output_root(spark, "screen_and_publish")
    for name in ("retail", "skincare"):
        table = spark.read.parquet(output_root(spark, "published", f"{name}_products"))
        assert counts[name].total_products == table.count()
        back = sinks.read_csv_back(spark, os.path.join(root, "csv", f"{name}_products"), table.schema)
        assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
        folder = os.path.join(root, "dashboard", f"{name}_products")
        parts = [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-")]
        dash = pd.concat([pd.read_csv(p, encoding="utf-8-sig", keep_default_na=False, na_values=[""])
                          for p in parts])
        assert list(dash.columns) == table.columns and len(dash) == table.count()


def test_reports_read_published_tables(spark, sf0001, tmp_path):
    published = {name: str(tmp_path / name) for name in ("retail", "skincare")}
    screening.screen_and_publish(spark, sf0001, str(tmp_path / "run"), published)
    for report in (reporting.risk_by_type, reporting.compare_by_brand, reporting.skincare_cmr, reporting.browse_products, reporting.rating_by_price_band):
        # no raw table is read: there is none
        assert report(spark, str(tmp_path / "nothing"), published=published).collect() == report(spark, sf0001).collect()


def test_product_records_parse_back(spark, sf0001):
    records = reporting.product_records_json(spark, sf0001)
    products = {r.product_id: r.asDict() for r in screening.retail_products(spark, sf0001).collect()}
    rows = records.collect()
    assert len(rows) == len(products)
    for r in rows:
        obj = json.loads(r.record)
        assert list(obj) == list(products[r.product_id])
        assert all(_same(obj[k], v) for k, v in products[r.product_id].items())


def test_forest_beats_the_training_mean(spark, sf001):
    data = modelling.RatingData(spark, sf001)
    raw = feat.assembler(False)
    pred = models.forest_estimator().fit(raw.transform(data.train)).transform(raw.transform(data.test))
    mean = data.train.agg(F.avg("rating")).first()[0]
    lo, hi = data.train.agg(F.min("rating"), F.max("rating")).first()
    err = pred.agg(
        F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("mean"),
        F.min("prediction").alias("pmin"), F.max("prediction").alias("pmax"),
    ).first()
    assert err.model < err.mean
    assert lo <= err.pmin and err.pmax <= hi


def test_ingest_report_and_snapshots(spark, sf0001):
    stamp = "20240101_000000"
    report = {r.source: r for r in ingest.ingest_sources(spark, sf0001, stamp=stamp).collect()}
    assert set(report) == set(ingest.SOURCES)
    for name, row in report.items():
        assert (row.rows > 0) == (row.status == "ok")
        written = os.path.isdir(os.path.join(output_root(spark, "snapshots"), stamp, name).replace("file:", ""))
        assert written == (row.rows > 0)


def test_report_files_hold_each_result(spark, sf0001):
    counts = {r.query: r.rows for r in reporting.run_report_queries(spark, sf0001).collect()}
    assert list(counts) == list(reporting.REPORT_QUERIES)
    root = output_root(spark, "run_report_queries")
    expected = reporting.top_risk_brands(spark, sf0001)
    back = sinks.read_csv_back(spark, os.path.join(root, "top_risk_brands"), expected.schema)
    assert back.collect() == expected.collect()
    assert counts["top_risk_brands"] == expected.count()
