"""Ordinary least squares of one column on another with the usual inference.

The sums of squares come from Spark's ``regr_*`` aggregates in one pass over the
points; the p values are computed on the single result row; residual quartiles are a
second pass over the points using the distributed exact quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.distributions import t_p_value
from tillsight.operators.quantiles import exact_quantiles
from tillsight.session import ensure_checkpoint_dir

RESIDUAL_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)


def least_squares(points: DataFrame, y: str = "y", x: str = "x") -> DataFrame:
    """One row: ``n``, coefficients, R squared, standard errors, t and p values, the F
    statistic and residual quartiles. Inference is null when n < 3 or x is constant,
    and t, p and F are null for a perfect fit, whose standard errors are 0;
    the coefficients are null when n < 2 or x is constant."""
    ensure_checkpoint_dir(points.sparkSession)
    # The points are read by the sums, both coefficients and the residuals; one
    # checkpoint spares recomputing them for each.
    pts = (
        points.select(F.col(y).cast("double").alias("y"), F.col(x).cast("double").alias("x"))
        .filter(F.col("y").isNotNull() & F.col("x").isNotNull())
        .checkpoint(eager=True)
    )
    sums = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_avgx("y", "x").alias("avgx"),
        F.regr_avgy("y", "x").alias("avgy"),
    )
    n = F.col("n")
    fit_ok = (n >= 2) & (F.col("sxx") > 0)
    infer_ok = (n >= 3) & (F.col("sxx") > 0)
    coef = sums.select(
        "*",
        F.when(fit_ok, F.col("sxy") / F.col("sxx")).alias("slope"),
    ).withColumn("intercept", F.when(fit_ok, F.col("avgy") - F.col("slope") * F.col("avgx")))
    rss = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    dof = (n - 2).cast("double")
    stats = (
        coef.withColumn("r_squared", F.when(fit_ok & (F.col("syy") > 0), F.lit(1.0) - rss / F.col("syy")))
        .withColumn("s2", F.when(infer_ok, rss / dof))
        .withColumn(
            "adj_r_squared",
            F.when(infer_ok, F.lit(1.0) - (F.lit(1.0) - F.col("r_squared")) * (n - 1).cast("double") / dof),
        )
        .withColumn("residual_se", F.sqrt("s2"))
        .withColumn("slope_se", F.sqrt(F.col("s2") / F.col("sxx")))
        .withColumn(
            "intercept_se",
            F.sqrt(F.col("s2") * (F.lit(1.0) / n.cast("double") + F.col("avgx") * F.col("avgx") / F.col("sxx"))),
        )
        .withColumn("slope_t", F.try_divide("slope", "slope_se"))
        .withColumn("intercept_t", F.try_divide("intercept", "intercept_se"))
        .withColumn("dof", F.when(infer_ok, dof))
    )
    stats = (
        stats.withColumn("slope_p", t_p_value(F.col("slope_t"), F.col("dof")))
        .withColumn("intercept_p", t_p_value(F.col("intercept_t"), F.col("dof")))
        .withColumn("f_statistic", F.col("slope_t") * F.col("slope_t"))
        .withColumn("f_p", F.col("slope_p"))
    )
    slope = coef.select("slope").scalar()
    intercept = coef.select("intercept").scalar()
    residuals = pts.select((F.col("y") - (intercept + slope * F.col("x"))).alias("r")).filter(F.col("r").isNotNull())
    q = exact_quantiles(residuals, [], "r", RESIDUAL_PROBS)
    names = ("resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max")
    # One struct from a single-row aggregate, read as a scalar subquery.
    quart = q.agg(
        F.struct(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(nm) for p, nm in zip(RESIDUAL_PROBS, names)])
    ).scalar()
    stats = stats.select("*", *[quart.getField(nm).alias(nm) for nm in names])
    return stats.select(
        F.col("n").cast("long").alias("n"),
        "slope",
        "intercept",
        "r_squared",
        "adj_r_squared",
        "residual_se",
        "slope_se",
        "intercept_se",
        "slope_t",
        "intercept_t",
        "slope_p",
        "intercept_p",
        "f_statistic",
        "f_p",
        "resid_min",
        "resid_q1",
        "resid_median",
        "resid_q3",
        "resid_max",
    )


def register_totals(sales: DataFrame, keys=("register",)) -> DataFrame:
    """One row per register (per ``keys``) with a known number: ``sales`` (total amount,
    as double) and ``sale_lines``."""
    keys = list(keys)
    known = F.col("register").isNotNull()
    return sales.filter(known).groupBy(*keys).agg(
        F.sum("amount").cast("double").alias("sales"),
        F.count(F.lit(1)).alias("sale_lines"),
    )


def register_regression(sales: DataFrame, y: str = "register", x: str = "sales", keys=("register",)) -> DataFrame:
    """``y`` regressed on ``x`` over the per-register totals (``register``, ``sales``,
    ``sale_lines``). The default fits the register number on the register's total sales,
    with registers of equal number merged across stores."""
    return least_squares(register_totals(sales, keys), y=y, x=x)
