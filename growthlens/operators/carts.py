"""Products that known users left in the cart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions import columns as C
from growthlens.operators.dedup import first_received

ANONYMOUS = "usr_guest"
CART_EVENTS = ["add_to_cart", "remove_from_cart", "purchase"]


def open_carts(events: DataFrame) -> DataFrame:
    """One row per user and product whose latest cart event is that it was put in.

    ``expected_value`` is what all users paid for the product on average.
    """
    log = first_received(events)
    latest = log.agg(F.max(F.unix_micros("event_timestamp"))).first()[0]
    kind, at = F.col("event_type"), F.col("event_timestamp")
    products = log.where("product_id IS NOT NULL")
    carts = (products.where((F.col("user_id") != ANONYMOUS) & kind.isin(*CART_EVENTS, "checkout")).groupBy("user_id", "product_id").agg(
        F.max(F.when(kind.isin(*CART_EVENTS), F.struct(at.alias("at"), "event_id", kind.alias("kind")))).alias("last"),
        F.max(F.when(kind == "checkout", at)).alias("checkout_at")).where("last.kind = 'add_to_cart'"))
    values = products.where(kind == "purchase").groupBy("product_id").agg(F.sum("revenue").alias("total"), F.count("revenue").alias("n"))
    hours = F.floor((F.lit(latest).cast("bigint") - F.unix_micros("last.at")) / 3_600_000_000)
    return carts.join(values, "product_id", "left").select(
        "user_id", "product_id", F.col("last.at").alias("carted_at"), hours.cast("bigint").alias("hours_open"),
        F.coalesce(F.col("checkout_at") >= F.col("last.at"), F.lit(False)).alias("checkout_started"),
        C.money_mean("total", "n").alias("expected_value"))
