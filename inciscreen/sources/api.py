"""Landed responses of the paged product search, flattened to products.

A scan is one run of a search over pages 1, 2, ...; the fetcher lands every
response (including failures) as a row. Flattening keeps, per (scan, page),
the latest response, finds where each scan stopped, and explodes the product
objects of the pages before the stop.

Plan shape: one aggregation on (scan_id, page) picks the standing response
(duplicate deliveries collapse there too). Bodies are parsed once, in Arrow
batches, since Spark's JSON functions rewrite fractions and accept trailing text;
the result is checkpointed, as the stop pages and the products both need it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.screen import broadcast_if_small
from ..settings import materialize, session_setting

SOURCE_TAG = "product_search_api"

# Output column and the product key it comes from.
PRODUCT_FIELDS = (
    ("product_name", "product_name"),
    ("brand", "brands"),
    ("ingredients_text", "ingredients_text"),
    ("categories", "categories"),
    ("country", "countries"),
    ("barcode", "code"),
)
#: Pages that a task takes over from Spark and parses at once.
PARSED_PAGES = 64
PRODUCT_COLUMNS = ("scan_id", "page", "position") + tuple(o for o, _ in PRODUCT_FIELDS) + ("source",)

_HALF_PAIR = re.compile("[\ud800-\udfff]")
_ITEM = pa.struct([("position", pa.int32()), *((out, pa.string()) for out, _ in PRODUCT_FIELDS)])
#: Type of a page's parsed products.
PRODUCTS_TYPE = "array<struct<position: int, " + ", ".join(f"{out}: string" for out, _ in PRODUCT_FIELDS) + ">>"
_PAGE_SCHEMA = f"scan_id bigint, page int, fetched_at timestamp, response_id bigint, status string, valid boolean, items int, products {PRODUCTS_TYPE}"


class _Fraction(float):
    """A number that remembers how the JSON text spells it."""

    def __new__(cls, text: str):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _reject(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _whole(text: str) -> int | _Fraction:
    """An integer; Python refuses to read very long ones, which keep their text."""
    return int(text) if len(text) < 4000 else _Fraction(text)


def _text(value) -> str | None:
    """A JSON value as text: strings as they are, numbers as spelt, null as null. Half
    of a surrogate pair, as cut texts end in, is no character and becomes U+FFFD."""
    if value is None:
        return None
    if not isinstance(value, str):
        value = value.text if isinstance(value, _Fraction) else json.dumps(value, ensure_ascii=False)
    return _HALF_PAIR.sub("\ufffd", value)


def parse_body(body: str | None) -> tuple[bool, int, list[dict]]:
    """(whether the body is JSON, length of its `products` array, its product
    objects with their positions). Elements that are no objects give no product; a
    missing key gives the empty string, an explicit null gives null."""
    try:
        page = json.loads(body, parse_float=_Fraction, parse_int=_whole, parse_constant=_reject)
    except (TypeError, ValueError, RecursionError):
        return False, 0, []
    found = page.get("products") if isinstance(page, dict) else None
    if not isinstance(found, list):
        return True, 0, []
    rows = [{"position": k, **{out: _text(p.get(key, "")) for out, key in PRODUCT_FIELDS}} for k, p in enumerate(found) if isinstance(p, dict)]
    return True, len(found), rows


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # a parsed page takes many times its text, so few are held at once
    for batch in (whole.slice(at, PARSED_PAGES) for whole in batches for at in range(0, len(whole), PARSED_PAGES)):
        valid, items, products = zip(*map(parse_body, batch.column(5).to_pylist()))
        parsed = [pa.array(valid, pa.bool_()), pa.array(items, pa.int32()), pa.array(products, pa.list_(_ITEM))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], *parsed], [*batch.schema.names[:5], "valid", "items", "products"])


def standing_responses(responses: DataFrame) -> DataFrame:
    """One response per (scan_id, page): the latest fetch, then the highest
    response_id. Copies delivered twice are identical and collapse here."""
    latest = F.max(F.struct("fetched_at", "response_id", "status", "body")).alias("r")
    return responses.groupBy("scan_id", "page").agg(latest).select(
        "scan_id", "page", "r.fetched_at", "r.response_id", "r.status", "r.body"
    )


def parse_pages(responses: DataFrame) -> DataFrame:
    """Replaces `body` by `valid` (whether it is JSON), `products` (its product objects)
    and `stops` (the page ends its scan). Works on tables and streams."""
    columns = ("scan_id", "page", "fetched_at", "response_id", "status", "body")
    pages = responses.select(*columns).mapInArrow(_parse, _PAGE_SCHEMA)
    stops = (F.col("status") == "network_error") | ((F.col("status") == "ok") & F.col("valid") & (F.col("items") == 0))
    return pages.withColumn("stops", stops)


def few_pages_at_once(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that start within this block hand pages to `parse_pages` in small batches.
    By default a batch has up to 10,000 rows, so the memory of a task would grow with its
    share of the responses."""
    return session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", PARSED_PAGES)


def classify_pages(standing: DataFrame) -> DataFrame:
    """The parsed pages, kept as they are read more than once."""
    with few_pages_at_once(standing.sparkSession):
        return materialize(parse_pages(standing))


def stop_pages(classified: DataFrame) -> DataFrame:
    """Per scan, the first page that ends it (null if none)."""
    return classified.groupBy("scan_id").agg(
        F.min(F.when(F.col("stops"), F.col("page"))).alias("stop_page")
    )


def products_from_pages(classified: DataFrame, stops: DataFrame, *extra: str) -> DataFrame:
    """Rows of every product on ok, valid pages before their scan's stop, followed
    by the page's columns named in `extra`."""
    pages = classified.join(broadcast_if_small(stops), "scan_id", "left").filter(
        (F.col("status") == "ok")
        & F.col("valid")
        & (F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page")))
    )
    return explode_products(pages, *extra)


def explode_products(pages: DataFrame, *extra: str) -> DataFrame:
    """One row per product of `pages`, followed by the page's columns named in `extra`."""
    rows = pages.select("scan_id", "page", *extra, F.explode("products").alias("p"))
    return rows.select("scan_id", "page", "p.*", F.lit(SOURCE_TAG).alias("source"), *extra)


def api_products(responses: DataFrame, *extra: str) -> DataFrame:
    """Flatten landed search responses into one row per fetched product, followed by
    the response's columns named in `extra`, such as `fetched_at`."""
    classified = classify_pages(standing_responses(responses))
    return products_from_pages(classified, stop_pages(classified), *extra)


def api_scan_report(responses: DataFrame) -> DataFrame:
    """Per scan: term, pages landed, ok and skipped pages, stop page, product
    rows, and first and last fetch time."""
    classified = classify_pages(standing_responses(responses))
    stops = stop_pages(classified)
    products = products_from_pages(classified, stops).groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("products")
    )
    landed = responses.groupBy("scan_id").agg(
        F.min("search_term").alias("search_term"),
        F.count_distinct("page").alias("pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    before_stop = F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page"))
    failed = F.col("status").isin("timeout", "http_error") | ~F.col("valid")
    per_page = classified.join(broadcast_if_small(stops), "scan_id", "left").groupBy("scan_id").agg(
        F.count_if((F.col("status") == "ok") & F.col("valid")).alias("ok_pages"),
        F.count_if(before_stop & failed).alias("skipped_pages"),
        F.first("stop_page").alias("stop_page"),
    )
    return (
        landed.join(per_page, "scan_id", "left")
        .join(products, "scan_id", "left")
        .select(
            "scan_id", "search_term", F.col("pages").cast("long"), "ok_pages", "skipped_pages",
            F.col("stop_page").cast("int"), F.coalesce("products", F.lit(0)).cast("long").alias("products"),
            "first_fetch", "last_fetch",
        )
    )


# Reference SQL (DuckDB, over the raw `api_responses` table) for the flattened
# products and the per-scan report, stated independently of the Spark code.
_API_CTES = """
standing AS (
  SELECT DISTINCT scan_id, page, fetched_at, response_id, status, body FROM api_responses
  QUALIFY row_number() OVER (PARTITION BY scan_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
checked AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS doc FROM standing
),
classified AS (
  SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS valid,
         CASE WHEN json_type(doc, '$.products') = 'ARRAY' THEN json_extract(doc, '$.products[*]') END AS items
  FROM checked
),
flagged AS (
  SELECT *,
    status = 'network_error' OR (status = 'ok' AND valid AND coalesce(len(items) = 0, true)) AS stops
  FROM classified
),
stop_pages AS (
  SELECT scan_id, min(CASE WHEN stops THEN page END) AS stop_page FROM flagged GROUP BY scan_id
),
product_rows AS (
  SELECT f.scan_id, f.page, (generate_subscripts(f.items, 1) - 1)::INTEGER AS position, unnest(f.items) AS p
  FROM flagged f JOIN stop_pages s USING (scan_id)
  WHERE f.status = 'ok' AND f.valid AND (s.stop_page IS NULL OR f.page < s.stop_page) AND f.items IS NOT NULL
),
api_products AS (
  SELECT scan_id, page, position,
    CASE WHEN json_exists(p, '$.product_name') THEN p ->> 'product_name' ELSE '' END AS product_name,
    CASE WHEN json_exists(p, '$.brands') THEN p ->> 'brands' ELSE '' END AS brand,
    CASE WHEN json_exists(p, '$.ingredients_text') THEN p ->> 'ingredients_text' ELSE '' END AS ingredients_text,
    CASE WHEN json_exists(p, '$.categories') THEN p ->> 'categories' ELSE '' END AS categories,
    CASE WHEN json_exists(p, '$.countries') THEN p ->> 'countries' ELSE '' END AS country,
    CASE WHEN json_exists(p, '$.code') THEN p ->> 'code' ELSE '' END AS barcode,
    'product_search_api' AS source
  FROM product_rows
)"""

API_PRODUCTS_SQL = f"WITH {_API_CTES}\nSELECT * FROM api_products"
API_SCAN_REPORT_SQL = f"""WITH {_API_CTES},
landed AS (
  SELECT scan_id, min(search_term) AS search_term, count(DISTINCT page)::BIGINT AS pages,
         min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM api_responses GROUP BY scan_id
),
per_page AS (
  SELECT f.scan_id,
    count(*) FILTER (WHERE f.status = 'ok' AND f.valid)::BIGINT AS ok_pages,
    count(*) FILTER (WHERE (s.stop_page IS NULL OR f.page < s.stop_page)
                     AND (f.status IN ('timeout', 'http_error') OR NOT f.valid))::BIGINT AS skipped_pages,
    min(s.stop_page)::INTEGER AS stop_page
  FROM flagged f JOIN stop_pages s USING (scan_id) GROUP BY f.scan_id
)
SELECT l.scan_id, l.search_term, l.pages, p.ok_pages, p.skipped_pages, p.stop_page,
       coalesce(c.products, 0)::BIGINT AS products, l.first_fetch, l.last_fetch
FROM landed l LEFT JOIN per_page p USING (scan_id)
LEFT JOIN (SELECT scan_id, count(*) AS products FROM api_products GROUP BY scan_id) c USING (scan_id)"""
