"""Product-native bookings: order lines attributed through the product dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import as_money, non_blank, trimmed


def product_units(products: DataFrame) -> DataFrame:
    """Products with a non-blank L2, units trimmed.  The product dimension
    does not grow with the facts, so Spark broadcasts it by its size."""
    units = (products.where(non_blank("business_unit_l2"))
             .select("product_id",
                     trimmed("business_unit_l1").alias("_product_l1"),
                     trimmed("business_unit_l2").alias("_product_l2")))
    return units


def booked_lines(lines: DataFrame, products: DataFrame, floor: dt.date = settings.REPORTING_FLOOR,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Each order line as an amount on its received day in its product's unit; a NULL price adds 0.

    ``keep`` names columns of the lines to hand through."""
    units = product_units(products)
    lines = lines.where(F.col("received_date") >= F.lit(floor))
    return (lines.join(units, trimmed(lines["product_number"]) == units["product_id"])
            .select(F.col("received_date").alias("report_date"), F.col("_product_l1").alias("business_unit_l1"),
                    F.col("_product_l2").alias("business_unit_l2"),
                    F.coalesce("price_net", F.lit(0)).cast("decimal(28,2)").alias("bookings"), *keep))


def bookings_daily_l2(line_items: DataFrame, products: DataFrame,
                      floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Bookings per received date and the product's own (trimmed) L1 and L2.

    A line matches a product when its number, trimmed of spaces, equals the
    stored product id (case matters); unmatched lines drop.  A NULL price
    counts as 0, so a group is never NULL; credits subtract.
    """
    units = product_units(products)
    lines = (line_items.where(F.col("received_date") >= F.lit(floor))
             .select("received_date", "product_number", "price_net"))
    joined = lines.join(units, trimmed(lines["product_number"]) == units["product_id"], "inner")
    price = F.coalesce(F.col("price_net"), F.lit(0).cast("decimal(18,2)"))
    return (joined.groupBy(F.col("received_date").alias("report_date"),
                           F.col("_product_l1").alias("business_unit_l1"),
                           F.col("_product_l2").alias("business_unit_l2"))
            .agg(as_money(F.sum(price)).alias("bookings")))
