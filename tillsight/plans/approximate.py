"""Jobs for the bounded-memory dashboard estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import approximate
from tillsight.plans.common import sale_lines


def approx_hourly_unique_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_hourly_unique_bills(sale_lines(spark, tables_dir))


def approx_amount_quantiles(
    spark: SparkSession, tables_dir: str, probs: Sequence[float] = approximate.DEFAULT_PROBS
) -> DataFrame:
    return approximate.approx_amount_quantiles(sale_lines(spark, tables_dir), probs)


def approx_top_products(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    return approximate.approx_top_products(sale_lines(spark, tables_dir), threshold)
