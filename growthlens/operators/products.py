"""Product and category revenue ranking, and the per-product funnel.

The event log is read once: purchases are aggregated to products, and that table is kept.
Ranks come from the k highest revenues and how many products have each, so products tied
on a revenue never meet in one task.  Category totals need every product, so they are
aggregated separately and joined to the few ranked rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import columns as C
from growthlens.functions.sql_rounding import pct_sql
from growthlens.operators.dedup import CLEAN_EVENTS_SQL, first_received
from growthlens.session import kept


def product_revenue(events: DataFrame) -> DataFrame:
    """Per (product_id, category) of purchases, NULLs as values: sessions, purchases, revenue."""
    purchases = first_received(events).where(F.col("event_type") == "purchase")
    return purchases.groupBy("product_id", "category").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum("revenue").alias("revenue_sum"),
        F.count("revenue").alias("priced"))


def category_revenue_rank(events: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Every purchase category ranked by the sum of its products' rounded revenue, NULL first."""
    products = product_revenue(events) if products is None else products
    totals = products.groupBy("category").agg(
        F.sum(F.round("revenue_sum", 2)).cast("decimal(18,2)").alias("category_revenue"))
    w = Window.orderBy(F.col("category_revenue").desc_nulls_first())
    return totals.select("category", "category_revenue", F.rank().over(w).cast("int").alias("category_rank"))


def top_products(events: DataFrame, k: int = 20) -> DataFrame:
    """Products with revenue rank ≤ k (ties kept, NULL revenue first) and a non-NULL category."""
    products = kept(product_revenue(events))
    highest = products.groupBy("revenue_sum").agg(F.count(F.lit(1)).alias("products")).orderBy(
        F.col("revenue_sum").desc_nulls_first()).limit(k)
    above = Window.orderBy(F.col("revenue_sum").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = highest.select(F.col("revenue_sum").alias("level"),
                           (F.coalesce(F.sum("products").over(above), F.lit(0)) + 1).alias("revenue_rank"))
    ranked = (products.where(F.col("category").isNotNull())
              .join(F.broadcast(ranks.where(F.col("revenue_rank") <= k)), F.col("revenue_sum").eqNullSafe(F.col("level"))))
    categories = category_revenue_rank(events, products).where(F.col("category").isNotNull())
    return (ranked.join(categories, "category")
            .select(F.col("revenue_rank").cast("int").alias("revenue_rank"), "product_id", "category",
                    "category_rank", "sessions", "purchases",
                    F.round("revenue_sum", 2).cast("decimal(18,2)").alias("total_revenue"),
                    C.money_mean("revenue_sum", "priced").alias("avg_order_value"))
            .orderBy("revenue_rank", "product_id"))


def product_funnel(events: DataFrame) -> DataFrame:
    """Per non-NULL product with stage events: viewers, carters, buyers, purchases, revenue, view-to-buy."""
    ev = (first_received(events).where(C.is_stage() & F.col("product_id").isNotNull()))
    et = F.col("event_type")
    per_user = ev.groupBy("product_id", "user_id").agg(
        F.max(C.flag(et == "page_view")).alias("viewed"),
        F.max(C.flag(et == "add_to_cart")).alias("carted"),
        F.max(C.flag(et == "purchase")).alias("bought"),
        F.count(F.when(et == "purchase", F.lit(1))).alias("purchases"),
        F.sum(F.when(et == "purchase", F.col("revenue"))).alias("revenue"))
    return (per_user.groupBy("product_id").agg(
        F.sum("viewed").cast("bigint").alias("viewers"),
        F.sum("carted").cast("bigint").alias("carters"),
        F.sum("bought").cast("bigint").alias("buyers"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        C.money_sum("revenue").alias("revenue"))
        .withColumn("view_to_buy_pct", C.pct("buyers", "viewers")))


# ---- reference SQL (DuckDB) -------------------------------------------------------------

PRODUCT_FUNNEL_SQL = CLEAN_EVENTS_SQL + f""",
p AS (
  SELECT product_id,
    count(DISTINCT CASE WHEN event_type = 'page_view' THEN user_id END) AS viewers,
    count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN user_id END) AS carters,
    count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    CAST(sum(revenue) FILTER (WHERE event_type = 'purchase') AS DECIMAL(18,2)) AS revenue
  FROM events WHERE product_id IS NOT NULL
    AND event_type IN ('page_view', 'add_to_cart', 'checkout', 'purchase')
  GROUP BY product_id)
SELECT *, {pct_sql('buyers', 'viewers')} AS view_to_buy_pct FROM p
"""
