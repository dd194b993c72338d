"""Probability scoring for binary outcomes using logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import checkpoint, write_scratch_table

# Number of pseudo-observations at the overall rate used to smooth each category's rate.
SMOOTHING_WEIGHT = 10
REGULARIZATION = 0.001
# Round scores because the last digits of floating-point sums depend on task completion order.
SCORE_DECIMALS = 6


def score_outcomes(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    score_col: str,
) -> DataFrame:
    """Train on rows with a boolean ``label`` and return the unlabelled rows with a probability in ``score_col``.

    Categorical columns of any cardinality are target-encoded as smoothed log-odds. Missing numeric
    values are imputed with the mean. Unlabelled rows do not affect training. If the training data
    lacks either class, every row gets the smoothed overall rate.
    """
    df = checkpoint(df.withColumn("label", F.col("label").cast("double")))
    labelled_df = df.filter("label IS NOT NULL")
    labelled_count, positive_count, *means = labelled_df.agg(
        F.count("*"),
        coalesce_zero(F.sum("label")),
        *(coalesce_zero(F.avg(column)) for column in numeric_cols),
    ).first()
    overall_rate = (positive_count + 1) / (labelled_count + 2)
    if positive_count in (0, labelled_count):
        return df.filter("label IS NULL").withColumn(score_col, F.lit(overall_rate))

    features_df = df.withColumns(
        {
            column: coalesce_zero(F.col(column) - mean)
            for column, mean in zip(numeric_cols, means)
        }
    )
    for category_col in categorical_cols:
        features_df = _target_encode(
            features_df, labelled_df, category_col, overall_rate
        )
    feature_cols = [*categorical_cols, *numeric_cols]
    logit = _fit_logit(features_df.filter("label IS NOT NULL"), feature_cols)
    probability = F.round(1 / (1 + F.exp(-logit)), SCORE_DECIMALS)
    return features_df.filter("label IS NULL").withColumn(score_col, probability)


def _target_encode(
    df: DataFrame, labelled_df: DataFrame, category_col: str, overall_rate: float
) -> DataFrame:
    """Replace a categorical column with its log-odds, using leave-one-out encoding to prevent target leakage."""
    category_stats_df = write_scratch_table(
        labelled_df.groupBy(category_col).agg(
            F.count("*").alias("_cases"), F.sum("label").alias("_positives")
        )
    )
    positives_expr = f"coalesce(_positives, 0) - coalesce(label, 0) + {SMOOTHING_WEIGHT * overall_rate}D"
    total_expr = f"coalesce(_cases, 0) - IF(label IS NULL, 0, 1) + {SMOOTHING_WEIGHT}"
    log_odds = F.expr(f"ln(({positives_expr}) / ({total_expr} - ({positives_expr})))")
    encoded_df = join_lookup(
        df, category_stats_df, category_col, match_nulls=True
    ).withColumn(category_col, log_odds)
    return encoded_df.drop("_cases", "_positives")


def _fit_logit(training_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training_df)
    model = LogisticRegression(regParam=REGULARIZATION).fit(
        checkpoint(assembled_df.select("features", "label"))
    )
    terms = (
        F.col(column) * float(weight)
        for column, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
