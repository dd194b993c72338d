"""Customer segmentation and rating prediction models."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.functions.money import money
from tallyhouse.operators.joins import join_lookup
from tallyhouse.retail.reports import as_customers
from tallyhouse.sources.codes import HIGHEST_RATING, LOWEST_RATING
from tallyhouse.sources.feeds import filter_uncancelled_orders
from tallyhouse.sources.scratch import checkpoint

# RFM features for clustering: recency, frequency and monetary value.
SEGMENT_FEATURES = ("double(recency_days)", "ln(order_count)", "ln(total_spent)")

# Regularisation pseudo-counts that shrink a bias towards zero when there are few reviews.
PRODUCT_PRIOR = 1
CUSTOMER_PRIOR = 2


def segment(
    people: DataFrame, orders: DataFrame, as_of: datetime, segments: int = 5
) -> DataFrame:
    """Cluster customers who have made a purchase, using k-means on standardised RFM features."""
    rfm_metrics = (
        filter_uncancelled_orders(orders)
        .filter(
            (F.col("order_date") < timestamp_ntz_lit(as_of))
            & (F.col("total_amount") > 0)
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of.date()), F.to_date(F.max("order_date"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            money(F.sum("total_amount")).alias("total_spent"),
        )
    )
    customers = checkpoint(
        rfm_metrics.join(as_customers(people), "customer_id", "semi")
    )
    feature_stats = customers.selectExpr(
        *(f"array(avg({x}), stddev_pop({x}))" for x in SEGMENT_FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return customers.withColumn("segment", F.lit(0))
    scaled_features = [
        (F.expr(x) - mean) / (stddev or 1)
        for x, (mean, stddev) in zip(SEGMENT_FEATURES, feature_stats)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=segments, seed=0, predictionCol="segment").fit(features_df)
    return model.transform(features_df).drop("features")


def predict_ratings(
    orders: DataFrame, items: DataFrame, learn_before: datetime
) -> DataFrame:
    """Predict ratings for reviews at or after ``learn_before``, training only on earlier reviews.

    Each prediction is the global mean plus a product bias (``liking``) and a customer bias
    (``generosity``). Each bias is fitted to the residuals of the other.
    Unseen customers and products have zero bias.
    """
    reviews = checkpoint(
        items.join(orders, "order_id")
        .select(
            "item_id",
            "customer_id",
            "product_id",
            "review.rating",
            "review.reviewed_at",
        )
        .filter(F.col("rating").between(LOWEST_RATING, HIGHEST_RATING))
        .dropna()
    )
    is_training = F.col("reviewed_at") < timestamp_ntz_lit(learn_before)
    global_mean = reviews.filter(is_training).agg(F.avg("rating")).first()[0]
    global_mean = global_mean or (LOWEST_RATING + HIGHEST_RATING) / 2
    train_df = reviews.filter(is_training).withColumn(
        "surprise", F.col("rating") - global_mean
    )

    def fit_product_biases(df: DataFrame, residual_expr: str) -> DataFrame:
        bias_expr = f"sum({residual_expr}) / (count(*) + {PRODUCT_PRIOR}) AS liking"
        return df.groupBy("product_id").agg(F.expr(bias_expr))

    customer_biases = (
        join_lookup(train_df, fit_product_biases(train_df, "surprise"), "product_id")
        .groupBy("customer_id")
        .agg(
            F.expr(
                f"sum(surprise - liking) / (count(*) + {CUSTOMER_PRIOR}) AS generosity"
            )
        )
    )
    product_biases = fit_product_biases(
        join_lookup(train_df, customer_biases, "customer_id"), "surprise - generosity"
    )
    prediction_expr = (
        f"round({global_mean}D + coalesce(liking, 0) + coalesce(generosity, 0), 6)"
    )
    test_df = join_lookup(
        join_lookup(reviews.filter(~is_training), product_biases, "product_id"),
        customer_biases,
        "customer_id",
    )
    return test_df.selectExpr(
        "item_id",
        "customer_id",
        "product_id",
        f"least(greatest({prediction_expr}, {LOWEST_RATING}), {HIGHEST_RATING}) AS predicted_rating",
    )
