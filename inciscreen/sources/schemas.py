"""Declared schemas of the raw inputs.

Every source is read with its schema declared, never inferred, so a changed
export fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SUBSTANCE_LIST = _schema(
    ("entry_no", LongType()),
    ("glossary_names", StringType()),
    ("chemical_name", StringType()),
    ("cas_number", StringType()),
    ("cmr", StringType()),
    ("product_scope", StringType()),
)

RETAIL_CATALOG = _schema(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("brand_name", StringType()),
    ("ingredients", StringType()),
    ("price_usd", DoubleType()),
    ("rating", DoubleType()),
    ("reviews", DoubleType()),
    ("loves_count", LongType()),
    ("primary_category", StringType()),
    ("secondary_category", StringType()),
    ("tertiary_category", StringType()),
    ("store_exclusive", IntegerType()),
    ("online_only", IntegerType()),
    ("limited_edition", IntegerType()),
    ("new", IntegerType()),
    ("src_order", LongType()),
)

SKINCARE_CATALOG = _schema(
    ("Label", StringType()),
    ("Brand", StringType()),
    ("Name", StringType()),
    ("Price", LongType()),
    ("Rank", DoubleType()),
    ("Ingredients", StringType()),
    ("Combination", IntegerType()),
    ("Dry", IntegerType()),
    ("Normal", IntegerType()),
    ("Oily", IntegerType()),
    ("Sensitive", IntegerType()),
    ("src_order", LongType()),
)

API_RESPONSES = _schema(
    ("response_id", LongType()),
    ("scan_id", LongType()),
    ("search_term", StringType()),
    ("page", IntegerType()),
    ("status", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

GLOSSARY_PAGES = _schema(
    ("page_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampType()),
    ("html", StringType()),
)

RATING_CANDIDATES = _schema(
    ("candidate_id", LongType()),
    ("price_usd", DoubleType()),
    ("restricted_ingredient_count", LongType()),
    ("cmr_count", LongType()),
    ("product_type", StringType()),
    ("brand_name", StringType()),
)

RAW_TABLES: dict[str, StructType] = {
    "substance_list": SUBSTANCE_LIST,
    "retail_catalog": RETAIL_CATALOG,
    "skincare_catalog": SKINCARE_CATALOG,
    "api_responses": API_RESPONSES,
    "glossary_pages": GLOSSARY_PAGES,
    "rating_candidates": RATING_CANDIDATES,
}
