"""Jobs for market-basket mining, the basket export and its import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions import calendar
from tillsight.operators import approximate, baskets, cleaning, long_rules, ranking, segments, suggestions
from tillsight.plans.common import CLASSED_LINES_SQL, history_sales, raw_lines, sale_lines, written
from tillsight.session import fresh_work_dir, write_and_read
from tillsight.sources import basket_csv, tables

RULE_COLUMNS = ("lhs", "rhs", "pair_count", "support", "confidence", "coverage", "lift")
TOP_RULE_COLUMNS = ("rank", "lhs", "rhs", "pair_count", "support", "confidence", "lift")


def basket_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bill-item pairs of all sale lines; nulls kept."""
    return baskets.basket_pairs(sale_lines(spark, tables_dir))


def sink_basket_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the bill-item pairs as a CSV folder at ``path`` (a new folder under the
    shared work root when omitted) and return the folder read back."""
    target = path or fresh_work_dir(spark, "basket_csv")
    basket_csv.write_basket_csv(basket_items(spark, tables_dir), target)
    return basket_csv.read_basket_csv(spark, target)


def scan_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per bill of the other till system's export."""
    return basket_csv.baskets(tables.read_basket_export(spark, tables_dir))


def _rules_from_pairs(pairs: DataFrame, min_support: float, min_confidence: float, keys=()) -> DataFrame:
    return baskets.pair_rules(baskets.bill_items(pairs, keys), keys, min_support, min_confidence)


def market_basket_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = baskets.MIN_SUPPORT,
    min_confidence: float = baskets.MIN_CONFIDENCE,
    path: str | None = None,
) -> DataFrame:
    """Rules mined from the basket CSV export read back in, labelled and ranked by
    confidence. The export's header is a header, never a basket."""
    target = path or fresh_work_dir(spark, "basket_csv")
    return rules_through_export(spark, sale_lines(spark, tables_dir), target, min_support, min_confidence)


def rules_through_export(
    spark: SparkSession, sales: DataFrame, path: str, min_support: float, min_confidence: float
) -> DataFrame:
    """Export the bill-item pairs of ``sales`` as a CSV folder at ``path``, read it back
    and mine labelled rules ranked by confidence from what was read."""
    basket_csv.write_basket_csv(baskets.basket_pairs(sales), path, mode="overwrite")
    reread = basket_csv.read_basket_csv(spark, path)
    rules = _rules_from_pairs(reread, min_support, min_confidence)
    return baskets.labelled_rules(rules).select(*RULE_COLUMNS, "label", "rank")


def association_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = baskets.MIN_SUPPORT,
    min_confidence: float = baskets.MIN_CONFIDENCE,
) -> DataFrame:
    """Rules mined straight from the sale lines of all stores."""
    rules = _rules_from_pairs(basket_items(spark, tables_dir), min_support, min_confidence)
    return rules.withColumn("label", baskets.rule_label()).select(
        "lhs", "rhs", "pair_count", "support", "confidence", "coverage", "rhs_support", "lift", "label"
    )


def store_association_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = baskets.MIN_SUPPORT,
    min_confidence: float = baskets.MIN_CONFIDENCE,
) -> DataFrame:
    """Rules mined within each store's own bills."""
    sales = sale_lines(spark, tables_dir).filter(F.col("store_number").isNotNull())
    pairs = sales.select(
        "store_number", F.col("order_id").alias("trans_id"), F.col("description").alias("prod_id")
    )
    rules = _rules_from_pairs(pairs, min_support, min_confidence, ("store_number",))
    return rules.select("store_number", "lhs", "rhs", "pair_count", "support", "confidence", "lift")


def _monthly_purchases(sales: DataFrame, *more: str) -> DataFrame:
    return sales.where("order_time is not null and order_id is not null and upc <> ''").select(
        *more,
        F.trunc(calendar.utc_date(F.unix_millis("order_time")), "month").alias("month"),
        F.col("order_id").alias("trans_id"),
        F.col("upc").alias("prod_id"),
    )


def monthly_rule_stability(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = baskets.MIN_SUPPORT,
    min_confidence: float = baskets.MIN_CONFIDENCE,
    classed: DataFrame | None = None,
) -> DataFrame:
    """Which product pairs of the receipt history are rules in month after month. Rules are mined in
    each UTC month's own bills; products are told apart by their code."""
    bought = _monthly_purchases(history_sales(spark, tables_dir, classed))
    rules = _rules_from_pairs(bought, min_support, min_confidence, ("month",))
    return baskets.rule_stability(rules, bought.select(F.countDistinct("month")).scalar())


def monthly_store_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = baskets.MIN_SUPPORT,
    min_confidence: float = baskets.MIN_CONFIDENCE,
    classed: DataFrame | None = None,
) -> DataFrame:
    """Which product pairs are rules within one store for two months running or longer, and in how many
    stores, to tell local habits from those of the whole chain."""
    bought = _monthly_purchases(history_sales(spark, tables_dir, classed), "store_number").where("store_number is not null")
    rules = _rules_from_pairs(bought, min_support, min_confidence, ("store_number", "month"))
    observed = bought.groupBy("store_number").agg(F.count_distinct("month").cast("int").alias("months_observed"))
    return baskets.lasting_rules(rules, observed)


def long_association_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = baskets.MIN_SUPPORT,
    min_bills: int = 5,
    min_confidence: float = baskets.MIN_CONFIDENCE,
) -> DataFrame:
    """Rules with two or more items on the left: what completes a basket that already holds them."""
    items = baskets.materialized(baskets.bill_items(basket_items(spark, tables_dir)))
    return long_rules.long_rules(items, min_support, min_bills, min_confidence)


def basket_suggestions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Further products for each weekend bill, from what past bills hold together.

    To measure the suggestions, each bill's last product by code is held out and the others are
    shown; ``popular`` is what one would offer without looking at the bill."""

    def bought(lines: DataFrame) -> DataFrame:
        known = cleaning.sale_lines(lines).where("order_id is not null and upc <> ''")
        return known.select(F.col("order_id").alias("trans_id"), F.col("upc").alias("item"))

    history = bought(tables.read_receipt_history(spark, tables_dir)).distinct()
    bills = bought(raw_lines(spark, tables_dir)).groupBy("trans_id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    asked = bills.where(F.size("items") > 1).select(
        F.col("trans_id").alias("order_id"), F.element_at("items", -1).alias("held_out"), F.slice("items", F.lit(1), F.size("items") - 1).alias("shown")
    )
    asked = write_and_read(asked, "asked-baskets")
    return asked.join(suggestions.suggest(history, asked, k), "shown").select("order_id", "held_out", "suggested", "popular")


def bill_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Segment of each bill by the departments it buys from, and how far it is from the segment's mean."""
    return segments.segment_bills(segments.bill_profiles(sale_lines(spark, tables_dir)), k)


def basket_export_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = baskets.MIN_SUPPORT,
    min_confidence: float = baskets.MIN_CONFIDENCE,
) -> DataFrame:
    """Rules mined from the other till system's basket export."""
    export = tables.read_basket_export(spark, tables_dir)
    clean = export.select(
        F.when(F.col("trans_id") != "NA", F.col("trans_id")).alias("trans_id"),
        F.when(F.col("prod_id") != "NA", F.col("prod_id")).alias("prod_id"),
    )
    return _rules_from_pairs(clean, min_support, min_confidence).select(*RULE_COLUMNS)


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = baskets.MIN_SUPPORT) -> DataFrame:
    return baskets.itemsets(baskets.bill_items(basket_items(spark, tables_dir)), min_support)


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rules_from_pairs(basket_items(spark, tables_dir), baskets.MIN_SUPPORT, baskets.MIN_CONFIDENCE)


def top_rules_by_confidence(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return ranking.top_k(_rules(spark, tables_dir), baskets.confidence_order(), k).select(*TOP_RULE_COLUMNS)


def top_rules_by_lift(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return ranking.top_k(_rules(spark, tables_dir), baskets.lift_order(), k).select(*TOP_RULE_COLUMNS)


def top_lift_rule_graph(spark: SparkSession, tables_dir: str, k: int = 20, out_dir: str | None = None) -> DataFrame:
    """Edges item -> rule -> item of the ``k`` highest-lift rules. The graph's vertices are written as
    table ``rule_graph_vertices`` under ``out_dir`` (a new folder under the shared work root when omitted)."""
    top = write_and_read(ranking.top_k(_rules(spark, tables_dir), baskets.lift_order(), k), "top-rules")
    written(spark, baskets.rule_graph_vertices(top), out_dir or fresh_work_dir(spark, "rule_graph"), "rule_graph_vertices")
    return baskets.rule_graph_edges(top)


def rule_graph_vertices(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Vertices of the graph of ``top_lift_rule_graph``: its rules and their items."""
    top = ranking.top_k(_rules(spark, tables_dir), baskets.lift_order(), k)
    return baskets.rule_graph_vertices(top).select("kind", "label", "support", "lift")


def rules_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the rules as a headed CSV folder in rank order, for spreadsheets and dashboards, at
    ``path`` (a new folder under the shared work root when omitted), and return the rows."""
    table = market_basket_rules(spark, tables_dir).select(
        "rank", F.col("label").alias("rules"), "support", "confidence", "lift", F.col("pair_count").alias("count")
    )
    # Quotes within a field are doubled, as spreadsheets read them, and spaces around names stay.
    table.orderBy("rank").write.mode("overwrite").csv(
        path or fresh_work_dir(spark, "rules_table"),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return table


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct items per bill for each store and weekday, with exact quartiles."""
    return baskets.basket_sizes(sale_lines(spark, tables_dir))


def approx_frequent_pairs(spark: SparkSession, tables_dir: str, min_support: float = baskets.MIN_SUPPORT) -> DataFrame:
    return approximate.approx_frequent_pairs(baskets.bill_items(basket_items(spark, tables_dir)), min_support)


def _rules_sql(items_sql: str, keys: str = "", min_support: float = 0.001, min_confidence: float = 0.05) -> str:
    """Reference SQL body (DuckDB) of two-item rules over a CTE of distinct
    (keys, t, item) rows, counting every pair by brute force without pruning."""
    k = f"{keys}, " if keys else ""
    on = " AND ".join([f"a.{c.strip()} = b.{c.strip()}" for c in keys.split(",") if c.strip()] + ["a.t = b.t"])
    join_n = f"JOIN n USING ({keys})" if keys else ", n"
    return f"""
, items AS ({items_sql}),
n AS (SELECT {k}count(DISTINCT t) AS n FROM items {"GROUP BY " + keys if keys else ""}),
ic AS (SELECT {k}item, count(*) AS c FROM items GROUP BY {k}item),
pc AS (
  SELECT {", ".join("a." + c.strip() for c in keys.split(",") if c.strip()) + ", " if keys else ""}a.item AS lhs, b.item AS rhs, count(*) AS nab
  FROM items a JOIN items b ON {on} AND a.item <> b.item GROUP BY ALL
), rules AS (
  SELECT {"pc." + ", pc.".join(c.strip() for c in keys.split(",")) + ", " if keys else ""}lhs, rhs, nab AS pair_count,
         CAST(nab AS DOUBLE) / n AS support,
         CAST(nab AS DOUBLE) / ia.c AS confidence,
         CAST(ia.c AS DOUBLE) / n AS coverage,
         CAST(ib.c AS DOUBLE) / n AS rhs_support,
         (CAST(nab AS DOUBLE) * CAST(n AS DOUBLE)) / (CAST(ia.c AS DOUBLE) * CAST(ib.c AS DOUBLE)) AS lift,
         '{{' || lhs || '}} => {{' || rhs || '}}' AS label
  FROM pc
  JOIN ic ia ON ia.item = pc.lhs {" ".join("AND ia." + c.strip() + " = pc." + c.strip() for c in keys.split(",") if c.strip())}
  JOIN ic ib ON ib.item = pc.rhs {" ".join("AND ib." + c.strip() + " = pc." + c.strip() for c in keys.split(",") if c.strip())}
  {join_n.replace("USING (" + keys + ")", "ON " + " AND ".join("n." + c.strip() + " = pc." + c.strip() for c in keys.split(",") if c.strip())) if keys else join_n}
  WHERE CAST(nab AS DOUBLE) / n >= {min_support} AND CAST(nab AS DOUBLE) / ia.c >= {min_confidence}
)
"""


_SALE_ITEMS = (
    "SELECT DISTINCT order_id AS t, description AS item FROM sales "
    "WHERE order_id IS NOT NULL AND description IS NOT NULL"
)
_EXPORT_ITEMS = (
    "SELECT DISTINCT trans_id AS t, prod_id AS item FROM basket_export "
    "WHERE trans_id IS NOT NULL AND prod_id IS NOT NULL AND trans_id <> 'NA' AND prod_id <> 'NA'"
)

# Reference SQL (DuckDB): distinct bill-item pairs of sale lines.
BASKET_ITEMS_SQL = CLASSED_LINES_SQL + "SELECT DISTINCT order_id AS trans_id, description AS prod_id FROM sales"

# Reference SQL (DuckDB): the CSV export read back equals the distinct pairs.
SINK_BASKET_CSV_SQL = BASKET_ITEMS_SQL

# Reference SQL (DuckDB): one basket per bill of the export, items sorted.
SCAN_BASKETS_SQL = (
    "WITH items AS (" + _EXPORT_ITEMS + ") "
    "SELECT t AS trans_id, list(item ORDER BY item) AS items, CAST(count(*) AS INTEGER) AS n_items "
    "FROM items GROUP BY t"
)

# Reference SQL (DuckDB): two-item rules of all bills, brute-force pair counting.
ASSOCIATION_RULES_SQL = CLASSED_LINES_SQL + _rules_sql(_SALE_ITEMS) + "SELECT * FROM rules"

# Reference SQL (DuckDB): rules with labels and rank by confidence.
MARKET_BASKET_RULES_SQL = (
    CLASSED_LINES_SQL
    + _rules_sql(_SALE_ITEMS)
    + "SELECT lhs, rhs, pair_count, support, confidence, coverage, lift, label, "
    "CAST(row_number() OVER (ORDER BY confidence DESC, lhs, rhs) AS INTEGER) AS rank FROM rules"
)

# Reference SQL (DuckDB): the five rules of highest confidence.
TOP_RULES_BY_CONFIDENCE_SQL = (
    CLASSED_LINES_SQL
    + _rules_sql(_SALE_ITEMS)
    + "SELECT CAST(row_number() OVER (ORDER BY confidence DESC, lhs, rhs) AS INTEGER) AS rank, "
    "lhs, rhs, pair_count, support, confidence, lift FROM rules "
    "ORDER BY confidence DESC, lhs, rhs LIMIT 5"
)

# Reference SQL (DuckDB): the twenty rules of highest lift.
TOP_RULES_BY_LIFT_SQL = (
    CLASSED_LINES_SQL
    + _rules_sql(_SALE_ITEMS)
    + "SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, lhs, rhs) AS INTEGER) AS rank, "
    "lhs, rhs, pair_count, support, confidence, lift FROM rules "
    "ORDER BY lift DESC, confidence DESC, lhs, rhs LIMIT 20"
)

# Reference SQL (DuckDB): edges of the twenty highest-lift rules.
TOP_LIFT_RULE_GRAPH_SQL = (
    CLASSED_LINES_SQL
    + _rules_sql(_SALE_ITEMS)
    + ", top AS (SELECT * FROM rules ORDER BY lift DESC, confidence DESC, lhs, rhs LIMIT 20) "
    "SELECT lhs AS src, label AS dst, 'item' AS src_kind, 'rule' AS dst_kind, support, lift FROM top "
    "UNION ALL SELECT label, rhs, 'rule', 'item', support, lift FROM top"
)

# Reference SQL (DuckDB): rules mined within each store.
STORE_ASSOCIATION_RULES_SQL = (
    CLASSED_LINES_SQL
    + _rules_sql(
        "SELECT DISTINCT store_number, order_id AS t, description AS item FROM sales "
        "WHERE store_number IS NOT NULL AND order_id IS NOT NULL AND description IS NOT NULL",
        keys="store_number",
    )
    + "SELECT store_number, lhs, rhs, pair_count, support, confidence, lift FROM rules"
)

# Reference SQL (DuckDB): rules mined within each month of the receipt history, and how long they hold.
MONTHLY_RULE_STABILITY_SQL = (
    CLASSED_LINES_SQL.replace("FROM receipt_lines", "FROM receipt_history")
    + _rules_sql(
        "SELECT DISTINCT CAST(date_trunc('month', order_time) AS DATE) AS month, order_id AS t, upc AS item "
        "FROM sales WHERE order_time IS NOT NULL AND order_id IS NOT NULL AND upc <> ''",
        keys="month",
    )
    + "SELECT lhs, rhs, CAST(count(*) AS INTEGER) AS months_held, "
    "(SELECT CAST(count(DISTINCT month) AS INTEGER) FROM items) AS months_observed, "
    "min(month) AS first_month, max(month) AS last_month, min(lift) AS min_lift, max(lift) AS max_lift "
    "FROM rules GROUP BY lhs, rhs"
)

# Reference SQL (DuckDB): rules of each store and month, and the longest run of months that they hold in.
MONTHLY_STORE_RULES_SQL = (
    CLASSED_LINES_SQL.replace("FROM receipt_lines", "FROM receipt_history")
    + _rules_sql(
        "SELECT DISTINCT store_number, CAST(date_trunc('month', order_time) AS DATE) AS month, order_id AS t, upc AS item "
        "FROM sales WHERE store_number IS NOT NULL AND order_time IS NOT NULL AND order_id IS NOT NULL AND upc <> ''",
        keys="store_number, month",
    )
    + """, runs AS (
  SELECT store_number, lhs, rhs, count(*) AS length FROM (
    SELECT store_number, lhs, rhs, year(month) * 12 + month(month)
           - row_number() OVER (PARTITION BY store_number, lhs, rhs ORDER BY month) AS run FROM rules
  ) GROUP BY store_number, lhs, rhs, run
), held AS (
  SELECT store_number, lhs, rhs, CAST(sum(length) AS INTEGER) AS months_held, CAST(max(length) AS INTEGER) AS longest_run
  FROM runs GROUP BY ALL HAVING max(length) >= 2
), observed AS (SELECT store_number, CAST(count(DISTINCT month) AS INTEGER) AS months_observed FROM items GROUP BY ALL)
SELECT store_number, lhs, rhs, months_held, longest_run, months_observed,
       CAST(count(*) OVER (PARTITION BY lhs, rhs) AS INTEGER) AS stores_held
FROM held JOIN observed USING (store_number)"""
)

# Reference SQL (DuckDB): rules of the other till system's export.
BASKET_EXPORT_RULES_SQL = (
    "WITH _ AS (SELECT 1)"
    + _rules_sql(_EXPORT_ITEMS)
    + "SELECT lhs, rhs, pair_count, support, confidence, coverage, lift FROM rules"
)

# Reference SQL (DuckDB): frequent single items and pairs.
FREQUENT_ITEMSETS_SQL = (
    CLASSED_LINES_SQL
    + ", items AS (" + _SALE_ITEMS + "), n AS (SELECT count(DISTINCT t) AS n FROM items), "
    "ic AS (SELECT item, count(*) AS c FROM items GROUP BY item), "
    "pc AS (SELECT a.item AS x, b.item AS y, count(*) AS c FROM items a JOIN items b "
    "ON a.t = b.t AND a.item < b.item GROUP BY ALL) "
    "SELECT [item] AS items, c AS bill_count, CAST(c AS DOUBLE) / n AS support FROM ic, n "
    "WHERE CAST(c AS DOUBLE) / n >= 0.001 "
    "UNION ALL SELECT [x, y], c, CAST(c AS DOUBLE) / n FROM pc, n WHERE CAST(c AS DOUBLE) / n >= 0.001"
)

BASKET_SIZE_DISTRIBUTION_SQL = CLASSED_LINES_SQL + """
, bills AS (
  SELECT store_number, day_name, count(DISTINCT description) AS size FROM sales
  WHERE order_id IS NOT NULL AND description IS NOT NULL GROUP BY store_number, day_name, order_id
)
SELECT store_number, day_name, count(*) AS bills, min(size) AS min_items, quantile_cont(size, 0.25) AS q1,
       quantile_cont(size, 0.5) AS median, quantile_cont(size, 0.75) AS q3, max(size) AS max_items
FROM bills GROUP BY store_number, day_name"""
