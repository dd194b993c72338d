"""Validation rules for raw product reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.intake import Field, Intake, LoadJob
from tallyhouse.operators.ordered import max_id_subquery
from tallyhouse.sources.codes import HIGHEST_RATING, LOWEST_RATING
from tallyhouse.sources.feeds import get_requests
from tallyhouse.sources.tables import TableSet

REVIEW_FIELDS = (Field("rating"), Field("review_text"))


def validate_review_requests(
    requests: DataFrame, people: DataFrame, products: DataFrame, max_id: Column
) -> Intake:
    """Validate add_review requests and assign IDs above ``max_id`` to the accepted ones.

    A review must reference an existing person and product, but no purchase is required. The rating
    is optional and must be in range if present.
    """
    valid_ratings = [str(rating) for rating in range(LOWEST_RATING, HIGHEST_RATING + 1)]
    validated = (
        Intake.from_objects(get_requests(requests, "add_review"), REVIEW_FIELDS)
        .refuse("required", F.expr("person_id IS NULL OR product_id IS NULL"))
        .refuse("range", ~F.col("rating").isin(valid_ratings))
        .refuse_orphans(people, "person_id")
        .refuse_orphans(products, "product_id")
        .with_new_keys("review_id", max_id)
    )
    return Intake(
        validated.rows.withColumn("rating", F.col("rating").try_cast("smallint"))
    )


def _validate_requests(tables: TableSet) -> Intake:
    max_id = max_id_subquery(
        "review_id", tables["order_items"].select("review.*"), tables["loaded_reviews"]
    )
    return validate_review_requests(
        tables["requests"], tables["people"], tables["products"], max_id
    )


LOAD_REVIEWS = LoadJob(
    "load_reviews",
    "loaded_reviews",
    _validate_requests,
    shown=("review_id", "rating"),
    dated="reviewed_at",
)
