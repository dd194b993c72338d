"""Validation rules and load job for raw product records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import code
from tallyhouse.operators.intake import Field, Intake, LoadJob
from tallyhouse.operators.ordered import max_id_subquery
from tallyhouse.sources.codes import MAX_TEXT_LENGTHS
from tallyhouse.sources.feeds import get_requests

PRODUCT_FIELDS = (
    Field("sku", required=True, max_length=MAX_TEXT_LENGTHS["products"]["sku"]),
    Field("product_name", max_length=MAX_TEXT_LENGTHS["products"]["product_name"]),
    Field("cost_price", "decimal(10,2)"),
    Field("stock_qty", "int", default="0"),
    Field("reorder_level", "int", default="10"),
    Field("max_stock", "int", default="500"),
)


def validate_product_requests(requests: DataFrame, products: DataFrame) -> Intake:
    """Validate ``add_product`` requests, keeping any supplied ``product_id`` and generating missing ones."""
    return (
        Intake.from_objects(get_requests(requests, "add_product"), PRODUCT_FIELDS)
        .refuse_duplicates(products, code("sku"), F.col("product_id"))
        .with_new_keys("product_id", max_id_subquery("product_id", products))
    )


LOAD_PRODUCTS = LoadJob(
    "load_products",
    "products",
    lambda tables: validate_product_requests(tables["requests"], tables["products"]),
    shown=(
        "product_id",
        "sku",
        "cost_price",
        "stock_qty",
        "reorder_level",
        "max_stock",
    ),
    dated="created_at",
)
