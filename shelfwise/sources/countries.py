"""The country code to name lookup."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

COUNTRY_SCHEMA = "country_code string, country_name string"


def countries(spark: SparkSession, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """A lookup DataFrame from (ISO alpha-2 code, name) pairs.

    For callers without a ``country_codes`` extract; any code list works,
    for example one taken from an ISO 3166 package.
    """
    return spark.createDataFrame(list(pairs), COUNTRY_SCHEMA)
