"""Repairing site and SKU codes that were mangled on their way.

A code's plain form leaves out what tools tend to lose or add: padding, the
letter case of site codes, the leading zeros of SKUs.  A code that isn't
listed becomes the listed code of the same plain form, if only one has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PADDING = r"^[ \t\r\n]+|[ \t\r\n]+$"


def plain_site_code(code: Column) -> Column:
    """Without outer blanks, tabs and line breaks, a-z in upper case."""
    return F.translate(F.regexp_replace(code, _PADDING, ""), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def plain_sku(code: Column) -> Column:
    """Without outer blanks, tabs and line breaks, then without leading zeros."""
    return F.regexp_replace(F.regexp_replace(code, _PADDING, ""), "^0+", "")


def _with_listed(df: DataFrame, column: str, listed: DataFrame, plain, out: str) -> DataFrame:
    """Add ``out``: the listed code meant by ``df[column]``, NULL if unknown or ambiguous.

    One join on the plain form answers both questions, since an exactly listed
    code is among those with its own plain form.
    """
    forms = (listed.where(F.col(column).isNotNull())
             .groupBy(plain(F.col(column)).alias("_form")).agg(F.collect_set(column).alias("_codes")))
    exact = F.array_contains("_codes", F.col(column))
    return (df.join(forms, plain(F.col(column)) == F.col("_form"), "left")
            .withColumn(out, F.when(exact, F.col(column)).when(F.size("_codes") == 1, F.col("_codes")[0]))
            .drop("_form", "_codes"))


def with_listed_codes(pos_sales: DataFrame, sites: DataFrame, products: DataFrame) -> DataFrame:
    """Sales with ``fixed_site_code`` and ``fixed_sku``, the listed codes they mean; see module doc."""
    with_site = _with_listed(pos_sales, "site_code", sites, plain_site_code, "fixed_site_code")
    return _with_listed(with_site, "sku", products, plain_sku, "fixed_sku")
