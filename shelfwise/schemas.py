"""Column layouts of the raw inputs and of the trusted and refined layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw extracts: dates and amounts of the two fact tables arrive as text.
RAW_COLUMNS: dict[str, list[str]] = {
    "products": ["sku", "category", "package_type", "brand_name", "barcode"],
    "sites": ["site_code", "country", "city", "zip_code", "channel"],
    "pos_sales": ["date", "site_code", "sku", "quantity", "loaded_at", "batch_id"],
    "stock_levels": ["site_code", "sku", "date", "stock"],
    "country_codes": ["country_code", "country_name"],
    "calendar_events": ["priority", "event_date", "factor", "event_name"],
    "weekday_factors": ["weekday", "factor"],
    "season_factors": ["category", "month", "factor"],
    "product_factors": ["sku", "factor"],
    "site_factors": ["site_code", "factor"],
    "base_demand": ["date", "site_code", "sku", "category", "base", "adjustment"],
    "stock_movements": ["site_code", "sku", "date", "demand", "retention", "receipts"],
}

# Raw columns that aren't text; extracts stored as text get these types back.
RAW_TYPES: dict[str, dict[str, str]] = {
    "pos_sales": {"loaded_at": "timestamp", "batch_id": "bigint"},
    "calendar_events": {"priority": "bigint", "event_date": "date", "factor": "double"},
    "weekday_factors": {"weekday": "int", "factor": "double"},
    "season_factors": {"month": "int", "factor": "double"},
    "product_factors": {"factor": "double"},
    "site_factors": {"factor": "double"},
    "base_demand": {"date": "date", "base": "double", "adjustment": "double"},
    "stock_movements": {"date": "date", "demand": "bigint", "retention": "double",
                        "receipts": "bigint"},
}

RAW_SALES_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

RAW_STOCK_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("stock", T.StringType()),
])

# Trusted layer, in output order.
TRUSTED_PRODUCTS = ["sku", "category", "package_type", "brand_name", "barcode",
                    "units_per_package"]
TRUSTED_SITES = ["country_code", "site_code", "city", "zip_code", "channel", "country_name"]
TRUSTED_SALES = ["full_date", "site_code", "sku", "quantity", "year", "month", "day",
                 "weekday_name"]
TRUSTED_STOCK = ["site_code", "sku", "full_date", "quantity", "year", "month", "day",
                 "weekday_name"]

TRUSTED_TYPES: dict[str, dict[str, str]] = {
    "products": {"sku": "string", "category": "string", "package_type": "string",
                 "brand_name": "string", "barcode": "string", "units_per_package": "int"},
    "sites": {"country_code": "string", "site_code": "string", "city": "string",
              "zip_code": "string", "channel": "string", "country_name": "string"},
    "sales": {"full_date": "date", "site_code": "string", "sku": "string",
              "quantity": "bigint", "year": "int", "month": "int", "day": "int",
              "weekday_name": "string"},
    "stock": {"site_code": "string", "sku": "string", "full_date": "date",
              "quantity": "bigint", "year": "int", "month": "int", "day": "int",
              "weekday_name": "string"},
}

# Enriched facts (not stored) and the refined serving tables.
_ENRICHED_HEAD = ["site_code", "sku"]
_ENRICHED_TAIL = ["year", "month", "day", "weekday_name", "category", "package_type",
                  "product_name", "barcode", "units_per_package", "city", "zip_code",
                  "channel", "country_name"]
ENRICHED_SALES = _ENRICHED_HEAD + ["items_sold"] + _ENRICHED_TAIL + ["units_sold"]
ENRICHED_STOCK = _ENRICHED_HEAD + ["items_in_stock"] + _ENRICHED_TAIL + ["units_in_stock"]

_REFINED_TAIL = ["year", "month", "day", "weekday_name", "category", "product_name",
                 "units_per_package", "city", "channel", "country_name"]
REFINED_SALES = _ENRICHED_HEAD + ["items_sold"] + _REFINED_TAIL
REFINED_STOCK = _ENRICHED_HEAD + ["items_in_stock"] + _REFINED_TAIL
