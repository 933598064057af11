"""Column profiles and data-quality counts of receipt lines.

Both are single passes: the profile's counts, extremes and means come from one
aggregate per subset, and only the quartiles take the distributed exact-quantile path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators import cleaning
from tillsight.operators.quantiles import quantiles_of_counts
from tillsight.session import write_and_read

# How each typed column is profiled.
NUMBER_COLUMNS = ("store_number", "department", "register", "amount", "hour_of_day")
TIME_COLUMNS = ("order_time",)
QUARTILES = (0.25, 0.5, 0.75)
# Subsets of lines profiled, by position: every line, then deductions only.
SUBSETS = ("all", "deduction")


def _data_type(column: str) -> str:
    if column in NUMBER_COLUMNS:
        return "number"
    if column in TIME_COLUMNS:
        return "timestamp"
    return "text"


def _as_double(column: str):
    if column in TIME_COLUMNS:
        # Epoch seconds, with the fraction of a second kept.
        return (F.unix_micros(F.col(column)).cast("double") / F.lit(1e6)).alias(column)
    return F.col(column).cast("double").alias(column)


def profile_columns(classed: DataFrame, columns=cleaning.TYPED_COLUMNS) -> DataFrame:
    """Per subset (``all`` lines and ``deduction`` lines) and column: rows, nulls, and for
    number and time columns the minimum, quartiles, mean and maximum as doubles.

    The lines are read once. Each line becomes one (subset, position, value) row per
    number or time column, plus one row holding its null pattern: a bitmask of which
    text columns are missing, since text columns only need their null counts. These
    rows are counted in one aggregation with integer keys and flat double values, so the
    explode and the map-side partial count stay in generated code. The table of distinct
    values, much smaller than the lines, is written once and serves the plain statistics,
    the null counts and the exact quartiles.
    """
    columns = list(columns)
    spark = classed.sparkSession
    measured = [c for c in columns if _data_type(c) != "text"]
    text = [c for c in columns if _data_type(c) == "text"]
    pattern_id = len(measured)
    # A line is counted in subset 0 (all lines) and, if it is a deduction, in subset 1.
    # A plain CASE rather than a lambda keeps the scan stage in generated code.
    subset_ids = F.when(F.col("line_class") == F.lit(cleaning.DEDUCTION), F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    null_pattern = sum(
        (F.when(F.col(c).isNull(), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, c in enumerate(text)), F.lit(0)
    ).cast("double")
    values = F.array(*[_as_double(c) for c in measured], null_pattern)
    # Both arrays are never empty, so the outer generators give the same rows; unlike the
    # inner ones they do not make the optimizer add a filter that computes each array twice.
    long_values = classed.select(F.explode_outer(subset_ids).alias("subset_id"), values.alias("vs")).select(
        "subset_id", F.posexplode_outer("vs").alias("col_id", "v")
    )
    counts = write_and_read(
        long_values.groupBy("subset_id", "col_id", "v").agg(F.count(F.lit(1)).alias("w")), "profile_counts"
    )
    subset_name = F.element_at(F.array(*[F.lit(s) for s in SUBSETS]), F.col("subset_id") + 1).alias("subset")
    w = F.col("w")

    # Number and time columns: everything from their own value counts.
    measured_counts = counts.filter(F.col("col_id") < pattern_id)
    measured_names = F.element_at(F.array(*[F.lit(c) for c in measured]), F.col("col_id") + 1)
    measured_types = F.element_at(F.array(*[F.lit(_data_type(c)) for c in measured]), F.col("col_id") + 1)
    measured_stats = measured_counts.groupBy("subset_id", "col_id").agg(
        F.sum(w).alias("n"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), w)), F.lit(0)).alias("n_missing"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        (F.sum(F.col("v") * w) / F.sum(F.when(F.col("v").isNotNull(), w))).alias("mean"),
    )
    q = quantiles_of_counts(measured_counts, ["subset_id", "col_id"], QUARTILES)
    wide_q = q.groupBy("subset_id", "col_id").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    measured_rows = measured_stats.join(wide_q, ["subset_id", "col_id"], "left").select(
        subset_name,
        measured_names.alias("column_name"),
        measured_types.alias("data_type"),
        "n",
        "n_missing",
        "min",
        "q1",
        "median",
        "mean",
        "q3",
        "max",
    )

    # Text columns: rows and nulls from the null patterns, one small row per pattern.
    pattern = F.col("v").cast("long")
    null_double = F.lit(None).cast("double")
    text_rows = (
        counts.filter(F.col("col_id") == pattern_id)
        .groupBy("subset_id")
        .agg(
            F.sum(w).alias("n"),
            *[F.sum(F.when((pattern.bitwiseAND(F.lit(1 << bit))) != 0, w).otherwise(0)).alias(c) for bit, c in enumerate(text)],
        )
        .select(
            "subset_id",
            "n",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in text])).alias("t"),
        )
        .select(
            subset_name,
            "t.column_name",
            F.lit("text").alias("data_type"),
            "n",
            "t.n_missing",
            *[null_double.alias(name) for name in ("min", "q1", "median", "mean", "q3", "max")],
        )
    )
    # Every subset and column has a row, also where no line is in the subset.
    names = [F.struct(F.lit(s).alias("subset"), F.lit(c).alias("column_name"), F.lit(_data_type(c)).alias("data_type"))
             for s in SUBSETS for c in columns]
    every = spark.range(1).select(F.explode(F.array(*names)).alias("name")).select("name.*")
    found = measured_rows.unionByName(text_rows).drop("data_type")
    return every.join(found, ["subset", "column_name"], "left").select(
        "subset",
        "column_name",
        "data_type",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("n_missing"), F.lit(0)).cast("long").alias("n_missing"),
        "min",
        "q1",
        "median",
        "mean",
        "q3",
        "max",
    )


def data_quality_report(raw: DataFrame) -> DataFrame:
    """One row of counts and shares of what cleaning sets apart, repeats included."""
    # The raw description decides whether filling happened, so flag it before cleaning.
    with_raw = cleaning.clean_lines(
        raw.withColumn("raw_description_missing", cleaning.description_missing(F.col("description"))),
        keep_extra=True,
    )
    cls = F.col("line_class")
    counts = with_raw.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(cls == cleaning.SALE).alias("sale_lines"),
        F.count_if(cls == cleaning.DEDUCTION).alias("deduction_lines"),
        F.count_if(cls == cleaning.EXCLUDED).alias("excluded_lines"),
        F.count_if(cls == cleaning.REJECTED).alias("rejected_lines"),
        F.count_if((cls == cleaning.DEDUCTION) & (F.col("amount") == 0)).alias("zero_lines"),
        F.count_if((cls == cleaning.SALE) & F.col("raw_description_missing")).alias("filled_description_lines"),
        F.countDistinct("line_id").alias("distinct_line_ids"),
    )
    total = F.col("total_lines")

    def share(c: str):
        return F.when(total != 0, F.col(c).cast("double") / total.cast("double")).alias(c.replace("_lines", "_share"))

    return counts.withColumn("repeated_lines", total - F.col("distinct_line_ids")).select(
        "total_lines",
        "sale_lines",
        "deduction_lines",
        "excluded_lines",
        "rejected_lines",
        "zero_lines",
        "filled_description_lines",
        "repeated_lines",
        share("deduction_lines"),
        share("excluded_lines"),
        share("rejected_lines"),
        share("filled_description_lines"),
        share("repeated_lines"),
    )
