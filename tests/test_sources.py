import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pyarrow as pa

from inciscreen.sources import api, glossary, sinks
from inciscreen.sources.schemas import API_RESPONSES
from inciscreen.sources.tables import read_table
from inciscreen.streaming import api_stream

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _body(products, **extra):
    return json.dumps({"count": 9, "page": 1, "page_size": 25, "products": products, **extra})


def _responses(spark, rows):
    return spark.createDataFrame(
        [(rid, scan, "serum", page, status, T0 + dt.timedelta(minutes=m), body)
         for rid, scan, page, status, m, body in rows],
        API_RESPONSES,
    )


def test_pages_skipped_and_scan_stopped(spark):
    # Made-up search responses: good, bad JSON, good, empty, good (page 5 is after the stop).
    p = {"product_name": "A", "brands": None, "code": 123}
    rows = [
        (1, 1, 1, "ok", 0, _body([p, {"brands": "B"}])),
        (2, 1, 2, "ok", 1, '{"products": [{"product_na'),
        (3, 1, 3, "ok", 2, _body([{"product_name": "Cé"}])),
        (4, 1, 4, "ok", 3, _body([])),
        (5, 1, 5, "ok", 4, _body([{"product_name": "late"}])),
        (5, 1, 5, "ok", 4, _body([{"product_name": "late"}])),
        (6, 2, 1, "timeout", 0, None),
        (7, 2, 2, "ok", 1, _body([{"product_name": "old"}])),
        (8, 2, 2, "ok", 9, _body([{"product_name": "new"}])),
        (9, 2, 3, "network_error", 10, None),
        (10, 2, 4, "ok", 11, _body([{"product_name": "after"}])),
    ]
    got = api.api_products(_responses(spark, rows)).orderBy("scan_id", "page", "position").collect()
    assert [(r.scan_id, r.page, r.position, r.product_name) for r in got] == [
        (1, 1, 0, "A"), (1, 1, 1, ""), (1, 3, 0, "Cé"), (2, 2, 0, "new"),
    ]
    first = got[0]
    assert first.brand is None and first.barcode == "123" and first.country == "" and first.source == "product_search_api"
    report = {r.scan_id: r for r in api.api_scan_report(_responses(spark, rows)).collect()}
    assert (report[1].pages, report[1].ok_pages, report[1].skipped_pages, report[1].stop_page, report[1].products) == (5, 4, 1, 4, 3)
    assert (report[2].pages, report[2].skipped_pages, report[2].stop_page, report[2].products) == (4, 1, 3, 1)


PAGE = """<html><body><div class="content">
<p>Before <a href="/wiki/Early">Early link</a></p>
<div class="mw-heading mw-heading2"><h2 id="Common_ingredients">Common ingredients</h2></div>
<p> Water &amp; more <a href="/wiki/Water" title="Water">Water</a> text <a href="/wiki/Special:Book">Book</a>
<a href="/wiki/UV">UV</a> <a href="https://other.example/x">Elsewhere</a><a href="#cite_note-1">[1]</a>
<a href="/wiki/Water">Water</a></p>
<ul><li><a href="/wiki/Listed">Listed item</a></li></ul>
<p>Second <b><a href="/wiki/Glycerin">Glycerin</a></b></p>
<div class="mw-heading mw-heading2"><h2 id="Next">Next</h2></div>
<p><a href="/wiki/After">After section</a></p>
</div></body></html>"""


def test_section_links():
    rows = glossary.section_links(PAGE, "https://wiki.example/wiki/Skin_care")
    assert [r[0] for r in rows] == ["WATER", "WATER", "GLYCERIN"]
    assert rows[0][1] == "https://wiki.example/wiki/Water"
    assert rows[0][2].startswith("Water & moreWatertext")
    assert glossary.section_links("<p>no section</p>", "https://x") == []


def test_glossary_links_first_page_wins(spark):
    pages = spark.createDataFrame(
        [(1, "https://a.example/p", T0 + dt.timedelta(days=1), PAGE),
         (2, "https://b.example/p", T0, PAGE),
         (3, "https://c.example/p", T0, None)],
        "page_id long, url string, fetched_at timestamp, html string",
    )
    got = {r.ingredient: r for r in glossary.glossary_links(pages).collect()}
    assert set(got) == {"WATER", "GLYCERIN"}
    assert got["WATER"].page_id == 2 and got["WATER"].link == "https://b.example/wiki/Water"


def test_stream_matches_batch_after_restart(spark, sf001):
    responses = read_table(spark, sf001, "api_responses").toPandas()
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = os.path.join(landing, "state")
    size = -(-len(responses) // 9)
    chunks = [responses.iloc[i:i + size] for i in range(0, len(responses), size)]

    def land(i):
        spark.createDataFrame(chunks[i], API_RESPONSES).coalesce(1).write.parquet(
            os.path.join(landing, "in", f"part{i:03d}.parquet"))

    def run():
        api_stream.run_api_products_stream(spark, os.path.join(landing, "in", "*.parquet"), state, max_files_per_trigger=1, fold_every=2)

    land(0)
    run()
    for i in range(1, len(chunks)):
        land(i)
    # A restart from the saved progress picks up the rest, one file per batch.
    run()
    run()
    streamed = api_stream.current_products(spark, state)
    batch = api.api_products(spark.createDataFrame(responses, API_RESPONSES))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # old changes and folds are written over
    assert len(os.listdir(os.path.join(state, "changes"))) == 4 and len(os.listdir(os.path.join(state, "folded"))) == 2


def test_stream_follows_a_moving_stop(spark):
    # Made-up search responses of one scan, each landing in a batch of its own.
    rows = [
        (1, 1, 3, "ok", 3, _body([{"code": "c"}])),
        (2, 1, 1, "ok", 1, _body([{"code": "a"}, {"code": "b", "brands": None}])),
        (3, 1, 2, "ok", 2, _body([])),
        (4, 1, 2, "ok", 9, _body([{"code": "d"}])),
        (5, 1, 2, "timeout", 5, None),
        (6, 1, 1, "ok", 9, "broken"),
    ]
    expected = [{"c"}, {"a", "b", "c"}, {"a", "b"}, {"a", "b", "c", "d"}, {"a", "b", "c", "d"}, {"c", "d"}]
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = os.path.join(landing, "state")
    for k, row in enumerate(rows):
        _responses(spark, [row, row]).coalesce(1).write.parquet(os.path.join(landing, "in", f"{k}.parquet"))
        api_stream.run_api_products_stream(spark, os.path.join(landing, "in", "*.parquet"), state, fold_every=2)
        assert {r.barcode for r in api_stream.current_products(spark, state).collect()} == expected[k]


def test_dashboard_export_round_trip(spark, sf001):
    products = spark.createDataFrame(
        [("P1", 'Say "hi", ok', None, 1.5), ("P2", None, "Crème", None)],
        "product_id string, product_name string, brand_name string, price_usd double",
    )
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sinks.write_dashboard_csv(products, os.path.join(out, "dash"))
    files = [f for f in os.listdir(os.path.join(out, "dash")) if f.startswith("part-")]
    for f in files:
        assert open(os.path.join(out, "dash", f), encoding="utf-8").read().startswith('﻿"product_id","product_name"')
    back = pd.concat([pd.read_csv(os.path.join(out, "dash", f), encoding="utf-8-sig") for f in files])
    assert list(back.columns) == ["product_id", "product_name", "brand_name", "price_usd"]
    assert sorted(back.product_id) == ["P1", "P2"]
    assert back[back.product_id == "P1"].product_name.iloc[0] == 'Say "hi", ok'
    sinks.write_csv(products, os.path.join(out, "csv"))
    again = sinks.read_csv_back(spark, os.path.join(out, "csv"), products.schema)
    assert sorted(again.collect()) == sorted(products.collect())


def test_catalog_csv_reader(spark):
    from inciscreen.sources.schemas import SKINCARE_CATALOG
    from inciscreen.sources.tables import read_catalog_csv

    # A made-up export: byte-order mark, doubled quotes, an embedded newline and N/A.
    text = ('﻿Label,Brand,Name,Price,Rank,Ingredients\n'
            'Cleanser,"Say ""Hi"" Co",Gel,12,4.5,"Water,\nGlycerin"\n'
            'Toner,N/A,Mist,N/A,0.0,Water\n')
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    rows = read_catalog_csv(spark, folder, SKINCARE_CATALOG).orderBy("src_order").collect()
    assert [(r.Brand, r.Price, r.Rank, r.Ingredients) for r in rows] == [
        ('Say "Hi" Co', 12, 4.5, "Water,\nGlycerin"), (None, None, 0.0, "Water")]
    assert rows[0].Label == "Cleanser" and rows[0].src_order < rows[1].src_order


def test_search_bodies():
    # Made-up bodies of search pages.
    rows = lambda body: [(p["position"], p["product_name"], p["barcode"]) for p in api.parse_body(body)[2]]
    assert rows('{"products": [{"code": "q"}, "text", null, {"code": null, "product_name": "z"}]}') == [(0, "", "q"), (3, "z", None)]
    assert rows('{"products": [{"product_name": 1.50, "code": 1e5}, {"product_name": 12, "code": true}]}') == [(0, "1.50", "1e5"), (1, "12", "true")]
    assert api.parse_body('{"products": [{"code": "q"}]} trailing') == (False, 0, [])
    assert api.parse_body('{"products": [NaN]}') == (False, 0, [])
    assert api.parse_body(None) == (False, 0, [])
    # half an emoji, as left by a cut text, and a number that Python refuses to read
    assert rows(r'{"products": [{"product_name": "\ud83d cut \ud83d\ude00", "code": %s}]}' % ("9" * 5000)) == [(0, "\ufffd cut \U0001f600", "9" * 5000)]
    assert rows(r'{"products": [{"product_name": ["\ude00"], "code": 1}]}') == [(0, '["\ufffd"]', "1")]
    assert api.parse_body("[]") == api.parse_body('{"products": {}}') == (True, 0, [])


def test_a_bad_element_does_not_end_a_scan(spark):
    # Made-up search responses.
    rows = [(1, 1, 1, "ok", 0, '{"products": ["text"]}'), (2, 1, 2, "ok", 1, _body([{"code": "b"}])), (3, 1, 3, "ok", 2, "[]"), (4, 1, 4, "ok", 3, _body([{"code": "late"}]))]
    assert [r.barcode for r in api.api_products(_responses(spark, rows)).collect()] == ["b"]


def test_unclosed_tags_nest_deep():
    page = PAGE.replace("<h2", "<p>" * 5000 + "<h2", 1)
    assert isinstance(glossary.section_links(page, "https://wiki.example/x"), list)
    open_tags = "<i>" * 5000
    section = f'<div><div><h2 id="Common_ingredients">x</h2></div><p>{open_tags}<a href="/wiki/Zinc">Zinc</a></p></div>'
    assert glossary.section_links(section, "https://wiki.example/x") == [("ZINC", "https://wiki.example/wiki/Zinc", "Zinc")]


def test_csv_round_trip(spark):
    rows = [(1, "line\nbreak", 0.5), (2, 'quo"te, comma', None), (3, "", 1.0), (4, None, 2.0), (5, " spaced ", 3.0), (6, "back\\slash", 4.0)]
    df = spark.createDataFrame(rows, "id long, name string, value double")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    assert sinks.write_csv(df, path) == len(rows)
    assert sorted(tuple(r) for r in sinks.read_csv_back(spark, path, df.schema).collect()) == rows


def test_few_parsed_pages_are_held_at_once():
    count = 3 * api.PARSED_PAGES + 1
    names = ["scan_id", "page", "fetched_at", "response_id", "status", "body"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(count))] * 5 + [pa.array(['{"products": [{}]}'] * count)], names)
    assert [len(b) for b in api._parse(iter([batch]))] == [api.PARSED_PAGES] * 3 + [1]


def test_few_pages_are_read_ahead_of_their_products():
    read = []

    def batches():
        for k in range(2):
            read.append(k)
            row = [pa.array([0] * 2 * api.PARSED_PAGES)] * 5
            yield pa.RecordBatch.from_arrays([*row, pa.array(['{"products": []}'] * 2 * api.PARSED_PAGES)], ["scan_id", "page", "fetched_at", "response_id", "status", "body"])

    pages = api._parse(batches())
    assert [(len(next(pages)), len(read)) for _ in range(4)] == [(api.PARSED_PAGES, 1)] * 2 + [(api.PARSED_PAGES, 2)] * 2


def test_python_is_handed_few_pages_at_once(spark, monkeypatch):
    parse, most = api._parse, api.PARSED_PAGES

    def checked(batches):
        for batch in batches:
            assert len(batch) <= most
            yield from parse(iter([batch]))

    monkeypatch.setattr(api, "_parse", checked)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    count = 20 * most
    # Made-up search responses.
    responses = _responses(spark, [(k, 1, k, "ok", 0, _body([{"code": str(k)}])) for k in range(count)]).coalesce(1)
    assert {r.barcode for r in api.api_products(responses).collect()} == {str(k) for k in range(count)}
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    responses.write.parquet(os.path.join(landing, "in"))
    api_stream.run_api_products_stream(spark, os.path.join(landing, "in"), os.path.join(landing, "state"))
    assert api_stream.current_products(spark, os.path.join(landing, "state")).count() == count
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
