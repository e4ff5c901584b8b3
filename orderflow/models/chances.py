"""Probability models for order cancellation and repeat purchases."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    exp,
    floor,
    greatest,
    lit,
    ln,
    log1p,
    sqrt,
    when,
)

from orderflow.analytics.customers import filter_valid_orders
from orderflow.functions.columns import is_cancelled, coalesce_zero
from orderflow.functions.money import to_cents, to_amount
from orderflow.functions.utc import DAY, micros_between, midnight
from orderflow.operators.joins import lookup, partitions_for
from orderflow.sources.scratch import cached, materialize, materialize_with_metrics

# Target encoding pseudo-count: smooths each category value's rate toward the overall rate.
_PRIOR_ROWS = 20


def clipped_log1p(value: Column | str) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    numeric_features: Mapping[str, Column],
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit a logistic regression for the boolean ``label_col`` on ``train_df`` and add ``chance`` to ``scoring_df``.

    ``numeric_features`` must be finite and moderate in range, e.g. log-scaled. ``categorical_cols`` are
    string columns that are target-encoded, so the model size is independent of their cardinality.
    If the training data does not contain both classes, every row gets the smoothed base rate.
    The fitted model is applied as a column expression.
    """
    numeric_cols = [expr.alias(name) for name, expr in numeric_features.items()]
    grouped_df = train_df.groupBy(
        col(label_col).cast("int").alias("label"), *categorical_cols, *numeric_cols
    ).count()
    examples, metrics = materialize_with_metrics(
        grouped_df, "examples", n_rows="sum(count)", n_positive="sum(count * label)"
    )
    n_rows = metrics["n_rows"] or 0
    n_positive = metrics["n_positive"] or 0
    if n_positive in (0, n_rows):
        return scoring_df.withColumn("chance", lit((n_positive + 1) / (n_rows + 2)))
    encodings = _fit_target_encodings(examples, categorical_cols, n_positive / n_rows)
    features = [
        *map(col, numeric_features),
        *(coalesce_zero(f"{name}_effect") for name in categorical_cols),
    ]
    encoded_df = _apply_target_encodings(examples, encodings).repartition(
        partitions_for(examples), *examples.columns
    )
    with cached(
        encoded_df.select(
            "label", "count", array_to_vector(array(*features)).alias("features")
        )
    ) as vectors:
        model = LogisticRegression(
            weightCol="count", regParam=min(0.1, 10 / n_rows), tol=1e-4
        ).fit(vectors.rows)
    # Round for reproducibility: the coefficients' last digits depend on task completion order.
    intercept, *weights = (
        round(float(value), 6) for value in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (feature * weight for feature, weight in zip(features, weights)), intercept
    )
    features_df = _apply_target_encodings(scoring_df, encodings).withColumns(
        numeric_features
    )
    return features_df.select(
        *scoring_df.columns, (1 / (1 + exp(-log_odds))).alias("chance")
    )


def _fit_target_encodings(
    examples: DataFrame, categorical_cols: Sequence[str], base_rate: float
) -> dict[str, DataFrame]:
    """Compute each category ``value``'s log-odds offset from the base rate, with more shrinkage for rarer values."""
    if not categorical_cols:
        return {}
    n = F.sum("count")
    smoothed_rate = base_rate + (F.sum(col("count") * col("label")) / n - base_rate) * (
        n - 1
    ) / (n + _PRIOR_ROWS)
    effect = ln(smoothed_rate / (1 - smoothed_rate)) - math.log(
        base_rate / (1 - base_rate)
    )
    unpivoted_df = examples.unpivot(
        ["label", "count"],
        [array(name).alias(name) for name in categorical_cols],
        "name",
        "value",
    )
    encodings = materialize(
        unpivoted_df.groupBy("name", "value").agg(effect.alias("effect")), "effects"
    )
    return {
        name: encodings.filter(col("name") == name).drop("name")
        for name in categorical_cols
    }


def _apply_target_encodings(
    df: DataFrame, encodings: Mapping[str, DataFrame]
) -> DataFrame:
    """Join the target encodings onto ``df``. Join keys are wrapped in arrays to make the join null-safe."""
    for name, encoding_df in encodings.items():
        keyed_df = df.withColumn("_value", array(name))
        df = lookup(
            keyed_df, encoding_df.toDF("_value", f"{name}_effect"), "_value"
        ).drop("_value")
    return df


def cancellation_risk(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the cancellation ``risk`` of orders on or after it.

    Features cover order size, payment method, channel and customer. A scored order's status is only
    used to populate ``was_cancelled`` for model evaluation.
    """
    basket_sizes = order_items.groupBy("order_id").agg(
        count("*").alias("n_items"), F.sum("quantity").alias("units")
    )
    age_decade = (
        when(col("age").between(10, 99), floor(col("age") / 10))
        .cast("string")
        .alias("decade")
    )
    customer_features = customers.select(
        "customer_id", "segment", "device", "country", age_decade
    )
    labelled_orders = orders.withColumn("was_cancelled", is_cancelled()).drop(
        "status", "currency"
    )
    features_df = materialize(
        lookup(labelled_orders, customer_features, "customer_id").join(
            basket_sizes, "order_id", "left"
        ),
        "orders",
    )
    amount = to_amount(to_cents("total_amount"))
    numeric_features = {
        "log_amount": clipped_log1p(amount),
        "lacks_amount": (coalesce_zero(amount) <= 0).cast("double"),
        "log_items": clipped_log1p("n_items"),
        "log_units": clipped_log1p("units"),
    }
    categorical_cols = [
        "payment_method",
        "channel",
        "segment",
        "device",
        "country",
        "decade",
    ]
    is_before_cutoff = col("created_at") < midnight(cutoff)
    train_df = features_df.filter(is_before_cutoff)
    scoring_df = features_df.filter(~is_before_cutoff)
    predictions = predict_probability(
        train_df, scoring_df, "was_cancelled", numeric_features, categorical_cols
    )
    return predictions.select("order_id", "was_cancelled", col("chance").alias("risk"))


# Time constants, in days, for the exponentially decayed order counts.
_LOOKBACK_DAYS = (7, 21, 63)


def _customer_features_as_of(
    orders: DataFrame, as_of_date: date, horizon: timedelta
) -> DataFrame:
    """Compute customer features at the start of ``as_of_date``, and whether each ordered within the horizon."""
    days_ago = micros_between("created_at", lit(midnight(as_of_date))) / DAY
    prior_order_age = when(days_ago > 0, days_ago)
    features_df = (
        filter_valid_orders(orders)
        .filter(col("created_at") < midnight(as_of_date + horizon))
        .groupBy("customer_id")
        .agg(
            count(prior_order_age).alias("n_orders_before"),
            bool_or(prior_order_age.isNull()).alias("ordered_again"),
            F.min(prior_order_age).alias("recency"),
            F.max(prior_order_age).alias("tenure"),
            *(
                F.sum(floor(1e6 * exp(-prior_order_age / days))).alias(f"faded_{days}")
                for days in _LOOKBACK_DAYS
            ),
        )
    )
    return features_df.filter(col("n_orders_before") > 0)


def repeat_purchase_probability(
    orders: DataFrame, cutoff: date, horizon_days: int = 30
) -> DataFrame:
    """Predict the ``chance`` of a repeat purchase within the horizon for customers who ordered before ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, so its labels are known by the cutoff. Orders
    on or after the cutoff are only used to populate ``ordered_again`` for model evaluation.
    """
    horizon = timedelta(days=horizon_days)
    numeric_features = {
        "log_orders": clipped_log1p("n_orders_before"),
        "log_recency": clipped_log1p("recency"),
        "root_recency": sqrt("recency"),
        "log_tenure": clipped_log1p("tenure"),
        # Expected number of orders since the last one, given the customer's historical order rate.
        "log_missed": clipped_log1p(
            F.expr("recency * n_orders_before / (tenure - recency + 14)")
        ),
        **{
            f"log_faded_{days}": clipped_log1p(col(f"faded_{days}") / 1e6)
            for days in _LOOKBACK_DAYS
        },
    }
    train_df, scoring_df = (
        _customer_features_as_of(orders, day, horizon)
        for day in (cutoff - horizon, cutoff)
    )
    predictions = predict_probability(
        train_df, scoring_df, "ordered_again", numeric_features
    )
    return predictions.select(
        "customer_id", "n_orders_before", "ordered_again", "chance"
    )
