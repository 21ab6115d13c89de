"""Declared schemas of the nine raw lab tables.

Every column is nullable and text is stored exactly as posted: keys and labels
may carry padding, differ in case, be blank or NULL.  Nothing here trims.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SHIPPED_CASES = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("business_unit_l1", T.StringType()),
    T.StructField("business_unit_l2", T.StringType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("is_shipped_case", T.BooleanType()),
    T.StructField("is_on_time_delivery", T.BooleanType()),
    T.StructField("tat_business_days", T.IntegerType()),
    T.StructField("is_remake", T.BooleanType()),
    T.StructField("remake_fault", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

INVOICE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("invoice_number", T.StringType()),
    T.StructField("line_item_id", T.LongType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("received_date", T.DateType()),
    T.StructField("business_unit_l1", T.StringType()),
    T.StructField("business_unit_l2", T.StringType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("line_revenue", MONEY),
    T.StructField("qualifying_units", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

LINE_ITEMS = T.StructType([
    T.StructField("line_item_id", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("received_date", T.DateType()),
    T.StructField("product_number", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price_net", MONEY),
    T.StructField("created_at", T.TimestampType()),
])

CASES = T.StructType([
    T.StructField("case_number", T.StringType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("analog_digital", T.StringType()),
    T.StructField("received_date", T.DateType()),
    T.StructField("created_at", T.TimestampType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_number", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("market_segment", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("business_unit_l1", T.StringType()),
    T.StructField("business_unit_l2", T.StringType()),
    T.StructField("analog_digital", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

TABS = T.StructType([
    T.StructField("tab_order", T.IntegerType()),
    T.StructField("tab", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("business_unit_l2", T.StringType()),
])

TARGETS = T.StructType([
    T.StructField("tab", T.StringType()),
    T.StructField("range_name", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("target", T.DoubleType()),
])

HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
])

EXPECTED_FIGURES = T.StructType([
    T.StructField("profile", T.StringType()),
    T.StructField("report_month", T.DateType()),
    T.StructField("tab", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("expected", T.DoubleType()),
    T.StructField("tolerance", T.DoubleType()),
])

LAB_SCHEMAS: dict[str, T.StructType] = {
    "shipped_cases": SHIPPED_CASES,
    "invoice_lines": INVOICE_LINES,
    "line_items": LINE_ITEMS,
    "cases": CASES,
    "accounts": ACCOUNTS,
    "products": PRODUCTS,
    "tabs": TABS,
    "targets": TARGETS,
    "holidays": HOLIDAYS,
    "expected_figures": EXPECTED_FIGURES,
}

# The tables the lab's systems deliver; expected figures are kept by hand.
RAW_TABLES = tuple(name for name in LAB_SCHEMAS if name != "expected_figures")

# The arrival-time column of each table that has one; it is excluded when
# rows are compared for repeats.
ARRIVAL_COLUMNS = {
    "shipped_cases": "loaded_at",
    "invoice_lines": "loaded_at",
    "line_items": "created_at",
    "cases": "created_at",
    "accounts": "created_at",
}
