"""Shared test helpers: comparing result sets and building small raw tables."""

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def plain_rows(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


RAW_SALES = "date string, site_code string, sku string, quantity string, loaded_at timestamp, batch_id bigint"
RAW_STOCK = "site_code string, sku string, date string, stock string"
PRODUCTS = "sku string, category string, package_type string, brand_name string, barcode string"
SITES = "site_code string, country string, city string, zip_code string, channel string"
COUNTRIES = "country_code string, country_name string"


def ts(day: str, hour: int = 3) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def write_tables(spark, root: str, tables: dict) -> str:
    """Write {name: (rows, ddl)} as <root>/<name>.parquet and return root."""
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet")
    return root
