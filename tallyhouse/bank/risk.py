"""Credit risk scoring and transaction anomaly detection."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import age_in_years
from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.functions.text import code, matches_code
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.scoring import score_outcomes
from tallyhouse.sources.scratch import checkpoint

# Weight of the prior, in pseudo-observations, when shrinking a variance toward that of its parent group.
PRIOR_WEIGHT = 8
# Prior variance of log amounts, and the cap on the variance that one group contributes to a pooled estimate.
PRIOR_VARIANCE = 0.5
MAX_POOLED_VARIANCE = 9.0
# Floor on the variance of log amounts, so that a small increase in a standing order is not flagged as an anomaly.
MIN_VARIANCE = 0.01


def predict_default_risk(
    loans: DataFrame, people: DataFrame, learn_before: date
) -> DataFrame:
    """Predict the default probability of each loan disbursed on or after ``learn_before``.

    The model is trained on earlier closed or defaulted loans, using only the loan terms and the borrower's
    age. The strongest predictor is the interest rate premium over the average rate for the loan type.
    """
    is_before_cutoff = F.col("disbursed_on") < F.lit(learn_before)
    samples = loans.filter(
        ~is_before_cutoff
        | (is_before_cutoff & matches_code("status", "defaulted", "closed"))
    ).withColumns(
        {
            "label": F.when(is_before_cutoff, matches_code("status", "defaulted")),
            "loan_type": code("loan_type"),
        }
    )
    avg_rates = (
        samples.filter("label IS NOT NULL AND interest_rate > 0")
        .groupBy("loan_type")
        .agg(F.avg("interest_rate").alias("usual_rate"))
    )
    borrowers = people.selectExpr("person_id AS cust_id", "dob")
    numeric_features = {
        "premium": F.expr("double(nullif(interest_rate, 0) - usual_rate)"),
        "age": age_in_years("dob", F.lit(learn_before)),
        "log_principal": F.log("principal"),
        "log_tenure": F.log("tenure_months"),
        "log_instalment": F.log("emi_amount"),
    }
    enriched = join_lookup(
        join_lookup(samples, avg_rates, "loan_type"), borrowers, "cust_id"
    )
    features = enriched.withColumns(numeric_features).select(
        "loan_id", "label", "loan_type", *numeric_features
    )
    scored = score_outcomes(
        features, ["loan_type"], list(numeric_features), "default_probability"
    )
    return scored.select("loan_id", "default_probability")


def find_unusual_transactions(
    accounts: DataFrame, ledger: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return the ``score_transactions`` rows with an absolute z-score of at least ``threshold``, largest first."""
    flagged = score_transactions(accounts, ledger).filter(
        F.abs("deviation") >= threshold
    )
    # Checkpoint first: a global sort reads its input twice, once to sample partition boundaries.
    return checkpoint(flagged).orderBy(F.abs("deviation").desc(), "txn_id")


def score_transactions(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Score each distinct transaction against the baseline amount for its account and transaction type.

    Amounts are compared on a log scale with a leave-one-out baseline, so that an outlier cannot mask
    itself. The baseline comes from the account's other transactions of that type, counted in
    ``compared_with``. The smaller that sample, the more the baseline shrinks toward the account's other
    transaction types and accounts of the same account type, and the larger the predictive variance.
    ``deviation`` is the signed z-score. Zero amounts are scored but excluded from the baseline.
    """
    transactions = checkpoint(
        ledger.select(
            "txn_id",
            "account_no",
            code("txn_type").alias("txn_type"),
            "txn_date",
            "amount",
        )
        .distinct()
        .withColumn("size", F.expr("log1p(abs(amount))"))
    )
    return (
        join_lookup(
            transactions,
            _add_expected_means(_compute_amount_stats(accounts, transactions)),
            ["account_no", "txn_type"],
            match_nulls=True,
        )
        .withColumn("others", F.expr("n - int(amount != 0)"))
        .withColumn("others_mean", F.expr("(n * mean - size) / greatest(others, 1)"))
        .withColumn(
            "others_squares",
            F.expr("squares - IF(amount = 0, 0, (size - mean) * (size - others_mean))"),
        )
        .withColumn(
            "variance",
            _shrink_variance(
                "greatest(others_squares, 0)",
                "greatest(others - 1, 0)",
                "peer_variance",
            ),
        )
        .withColumn("doubt", F.expr("1 / (1 / expected_variance + others / variance)"))
        .withColumn(
            "usual",
            F.expr(
                "(expected / expected_variance + others * others_mean / variance) * doubt"
            ),
        )
        .selectExpr(
            "txn_id",
            "account_no",
            "txn_type",
            "txn_date",
            "amount",
            "CAST(expm1(greatest(usual, 0)) AS decimal(38,2)) AS usual_amount",
            "others AS compared_with",
            "round((size - usual) / sqrt(variance + doubt), 2) AS deviation",
        )
    )


def _compute_amount_stats(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the count, mean and sum of squared deviations of non-zero log amounts per account and transaction type."""
    nonzero_log_amount = F.expr("IF(amount != 0, size, NULL)")
    stats = transactions.groupBy("account_no", "txn_type").agg(
        F.count(nonzero_log_amount).alias("n"),
        coalesce_zero(F.avg(nonzero_log_amount)).alias("mean"),
        coalesce_zero(
            F.var_pop(nonzero_log_amount) * F.count(nonzero_log_amount)
        ).alias("squares"),
    )
    with_account_type = stats.join(
        accounts.select("account_no", "type_id"), "account_no", "left"
    )
    return checkpoint(with_account_type.withColumn("known", F.expr("int(n > 0)")))


def _add_expected_means(stats: DataFrame) -> DataFrame:
    """Add each group's leave-one-out prior mean (``expected``) and the variance of that estimate."""
    pooled_aggs = [
        F.expr("sum(known) AS habits"),
        F.expr("sum(mean) AS means"),
        F.expr("sum(n - known) AS freedom"),
        F.expr(
            f"sum(least(squares, {MAX_POOLED_VARIANCE}D * (n - known))) AS pooled_squares"
        ),
    ]
    peer_stats = stats.groupBy("type_id", "txn_type").agg(*pooled_aggs)
    global_stats = (
        stats.agg(*pooled_aggs)
        .fillna(0)
        .withColumn("variance", _shrink_variance("pooled_squares", "freedom"))
        .first()
    )
    global_mean_sql = f"coalesce(try_divide({global_stats.means}D - mean, {global_stats.habits} - known), mean)"
    with_peer_stats = checkpoint(
        join_lookup(stats, peer_stats, ["type_id", "txn_type"], match_nulls=True)
        .withColumn(
            "peer_mean",
            F.expr(f"(means - mean + {global_mean_sql}) / (habits - known + 1)"),
        )
        .withColumn(
            "peer_variance",
            _shrink_variance("pooled_squares", "freedom", f"{global_stats.variance}D"),
        )
        .withColumn("offset", F.expr("known * (mean - peer_mean)"))
    )
    account_offsets = with_peer_stats.groupBy("account_no").agg(
        F.expr("sum(known) AS types"),
        F.expr("sum(offset) AS offsets"),
        F.expr("sum(offset * offset) AS offset_squares"),
    )
    # Decompose the offset variance into between-account and within-account (across transaction types) components.
    within_squares_sql = f"least(offset_squares - offsets * offsets / types, {MAX_POOLED_VARIANCE}D * (types - 1))"
    total_squares_sql = f"least(offset_squares, {MAX_POOLED_VARIANCE}D * types)"
    within_variance, total_variance = (
        account_offsets.filter("types > 0")
        .agg(
            _shrink_variance(f"sum({within_squares_sql})", "sum(types - 1)"),
            _shrink_variance(f"sum({total_squares_sql})", "sum(types)"),
        )
        .first()
    )
    effective_count_sql = f"(types - known + {within_variance / max(total_variance - within_variance, MIN_VARIANCE)}D)"
    return join_lookup(with_peer_stats, account_offsets, "account_no").selectExpr(
        "account_no",
        "txn_type",
        "n",
        "mean",
        "squares",
        "peer_variance",
        f"peer_mean + (offsets - offset) / {effective_count_sql} AS expected",
        f"{within_variance}D * (1 + 1 / {effective_count_sql}) AS expected_variance",
    )


def _shrink_variance(
    sum_squares: str, dof: str, prior_variance: str = f"{PRIOR_VARIANCE}D"
) -> Column:
    """Estimate a variance from ``sum_squares`` with ``dof`` degrees of freedom, shrunk toward ``prior_variance``."""
    variance_sql = f"(coalesce({sum_squares}, 0) + {PRIOR_WEIGHT} * {prior_variance}) / (coalesce({dof}, 0) + {PRIOR_WEIGHT})"
    return F.greatest(F.expr(variance_sql), F.lit(MIN_VARIANCE))
