"""Raw marketplace tables, each stored as a Parquet file or directory named `<table>.parquet`.

Any table may contain nulls, missing-value markers, untrimmed strings, duplicate rows and duplicate keys.

- `order_lines`: one product sold in one order. Prices are per unit, returns have a negative
  quantity, and dates are strings in yyyy-MM-dd format.
- `products`, `sellers`, `sales_regions`: the catalog, the seller directory and each region's manager.
- `shop_exports`: another channel's denormalized export, all strings, with manually entered names and M/d/yyyy dates.
- `uploads`: raw user-uploaded files. `file_no` is the position in the set's merge order, and
  `merge_key` is the user-selected join key, if any.
- `sale_feed`: streaming sale events with at-least-once delivery.
- `order_corrections`, `product_updates`: change records for order lines and the catalog, each an
  `upsert` or a `delete`.
- `product_renames`: a mapping from retired product IDs to their replacements.
- `price_list`: the catalog's list prices, per unit.
- `till_exports`: point-of-sale records, all strings, with a 20-digit serial number and five date columns, each
  written by a different system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "order_lines": "order_id string, product_id string, quantity bigint, price double, sale_date string",
    "products": "product_id string, product_name string, category string, seller_id string",
    "sellers": "seller_id string, seller_name string, region_name string",
    "sales_regions": "region_name string, manager string",
    "shop_exports": (
        "order_id string, product_id string, category string, seller_name string, quantity string, price string, "
        "amount_paid string, sale_date string, gift string, postal_code string, note string"
    ),
    "uploads": "file_id bigint, set_id bigint, file_no int, file_name string, merge_key string, file_bytes binary",
    "sale_feed": (
        "event_id bigint, received_at timestamp_ntz, order_id string, product_id string, quantity bigint, "
        "price double, sold_at timestamp_ntz"
    ),
    "order_corrections": (
        "correction_id bigint, order_id string, product_id string, change_type string, quantity bigint, "
        "price double, sale_date string, corrected_at timestamp_ntz"
    ),
    "product_updates": (
        "update_id bigint, product_id string, change_type string, product_name string, category string, "
        "seller_id string, changed_at timestamp_ntz"
    ),
    "product_renames": "old_product_id string, new_product_id string, renamed_on date",
    "price_list": "product_id string, list_price double",
    "till_exports": (
        "line_ref string, product_id string, quantity string, price string, member string, sold_at string, "
        "shipped_on string, paid_on string, booked_on string, billing_month string"
    ),
}

# Deduplication key for the sale feed, which may deliver the same sale more than once.
SALE_COLUMNS = ("order_id", "product_id", "quantity", "price", "sold_at")
SALE_SCHEMA = "order_id string, product_id string, quantity bigint, price double, sold_at timestamp_ntz"

# Non-key product attributes in the catalog.
CATALOG_VALUES = ("product_name", "category", "seller_id")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
