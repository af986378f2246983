"""Logistic regression model of purchase propensity, with a time-based train/test split."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.nulls import not_null
from tallymill.sources.scratch import materialize

FEATURES = ("page_views", "cart_adds", "impressions", "ad_clicks")

# Light L2 regularization keeps the weights finite when a feature perfectly separates the classes.
RIDGE_PENALTY = 1e-3

# Round the weights so that floating-point summation order across tasks does not affect the scores.
WEIGHT_DIGITS = 6

# Clipping the log odds keeps every probability strictly between 0 and 1.
MAX_LOG_ODDS = 12.0

INTERCEPT = "intercept"


def labelled_visits(visits: DataFrame, split_date: date) -> DataFrame:
    """Build features and labels from ``visit_counts`` with a start time. Train on visits before ``split_date``."""
    split = F.when(F.col("start_time").cast("date") < split_date, "train").otherwise(
        "test"
    )
    return visits.filter(not_null("start_time")).select(
        "visit_id",
        split.alias("data_split"),
        *FEATURES,
        (F.col("purchases") > 0).alias("has_purchase"),
    )


def train(labelled: DataFrame) -> DataFrame:
    """Fit the model and return the log-odds ``weight`` of each ``term``.

    Weights are null unless the training set contains both classes. Visits with identical features and label are
    aggregated into one weighted row, so the fit iterates over distinct combinations rather than over all visits.
    """
    terms = _terms()
    train_groups = labelled.filter(F.col("data_split") == "train").groupBy(
        *FEATURES, "has_purchase"
    )
    weighted_rows = materialize(
        train_groups.agg(F.count("*").alias("visits")).sortWithinPartitions(
            *FEATURES, "has_purchase"
        )
    )
    weights = [None] * (len(terms) + 1)
    if weighted_rows.select("has_purchase").distinct().count() == 2:
        features = array_to_vector(F.array(*terms.values()))
        examples = weighted_rows.select(
            features.alias("features"), F.col("has_purchase").cast("double"), "visits"
        )
        model = LogisticRegression(
            labelCol="has_purchase", weightCol="visits", regParam=RIDGE_PENALTY
        ).fit(examples)
        weights = [
            round(float(weight), WEIGHT_DIGITS)
            for weight in (model.intercept, *model.coefficients)
        ]
    weights_by_term = F.map_from_arrays(
        F.lit([INTERCEPT, *terms]), F.lit(weights).cast("array<double>")
    )
    return labelled.sparkSession.range(1, numPartitions=1).select(
        F.explode(weights_by_term).alias("term", "weight")
    )


def score(labelled: DataFrame, model: DataFrame) -> DataFrame:
    """Add each visit's ``purchase_probability``, computed as a column expression from the ``train`` weights."""
    weights = dict(model.collect())
    log_odds = F.lit(weights[INTERCEPT]).cast("double")
    for name, term in _terms().items():
        log_odds += term * weights[name]
    clipped_log_odds = F.signum(log_odds) * F.least(
        F.abs(log_odds), F.lit(MAX_LOG_ODDS)
    )
    return labelled.withColumn(
        "purchase_probability", 1 / (1 + F.exp(-clipped_log_odds))
    )


def evaluation(scores: DataFrame) -> DataFrame:
    """Return one row comparing mean test log loss to a baseline that always predicts the training purchase rate."""
    is_test = F.col("data_split") == "test"
    label = F.col("has_purchase").cast("double")
    train_rate = F.avg(F.when(~is_test, label))
    test_rate = F.avg(F.when(is_test, label))
    return scores.agg(
        F.count_if(~is_test).alias("train_visits"),
        F.count_if(is_test).alias("test_visits"),
        F.avg(F.when(is_test, _log_loss(label, F.col("purchase_probability")))).alias(
            "model_log_loss"
        ),
        _log_loss(test_rate, train_rate).alias("constant_log_loss"),
    )


def _terms() -> dict[str, Column]:
    """Build a nonzero indicator and a log1p term per count. The log dampens outliers with thousands of events."""
    indicators = {f"any_{name}": (F.col(name) > 0).cast("double") for name in FEATURES}
    return indicators | {f"log_{name}": F.log1p(name) for name in FEATURES}


def _log_loss(label: Column, probability: Column) -> Column:
    return -(label * F.log(probability) + (1 - label) * F.log(1 - probability))
