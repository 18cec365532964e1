"""Learned and forecast customer-value signals, trained with Spark ML on the facts.

* :func:`completion_propensity` - logistic regression (Spark ML, distributed
  L-BFGS) giving each open order the probability that it ends ``COMPLETED``.
  Labels come from stored facts with final statuses; a fifth of the labeled
  facts, chosen by a hash of ``order_id``, is held out for evaluation.  The
  customer's completion rate is target-encoded from the training split only
  (smoothed towards the base rate), so no row sees its own label.
* :func:`customer_value_forecast` - each customer's completed USD value over
  the next period, from the recent daily run-rate of their own history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions.money import COMPLETED_STATUS, cents
from ordersmith.session import new_work_dir, shared_dir

FINAL_NEGATIVE = ("CANCELLED", "REFUNDED")
OPEN_STATUSES = ("PENDING", "SHIPPED")
HOLDOUT_BUCKETS = 5
SMOOTHING = 20.0
REG_GRID = (1.0, 0.1, 0.01)


@dataclass
class PropensityResult:
    predictions: DataFrame
    #: None where there is nothing to learn from, and not a number where nothing is held out.
    holdout_log_loss: float | None
    constant_log_loss: float | None
    base_rate: float | None
    reg_param: float | None


def labeled_facts(facts: DataFrame) -> DataFrame:
    """Facts with a final status: label 1 for COMPLETED, 0 for CANCELLED or REFUNDED."""
    final = F.col("status").isin(COMPLETED_STATUS, *FINAL_NEGATIVE)
    return facts.filter(final).withColumn("label", (F.col("status") == F.lit(COMPLETED_STATUS)).cast("double"))


def _is_holdout(order_id) -> F.Column:
    return F.pmod(F.xxhash64(order_id), F.lit(HOLDOUT_BUCKETS)) == 0


def _with_features(df: DataFrame) -> DataFrame:
    """Model inputs from an order row carrying ``_enc`` and ``_hist`` (customer encoding)."""
    return df.withColumns({
        "customer_rate": F.col("_enc"),
        "customer_history": F.log1p(F.col("_hist")),
        "log_usd": F.log1p(F.greatest(F.col("usd_amount"), F.lit(0.0))),
        "month": F.month("order_date").cast("double"),
        "weekday": F.dayofweek("order_date").cast("double"),
    })


def _features(df: DataFrame, encoding: DataFrame, base_rate: float) -> DataFrame:
    """Rows scored with the training encoding; unseen customers get the base rate."""
    joined = df.join(encoding, "customer_id", "left").withColumns({
        "_enc": F.coalesce(F.col("_enc"), F.lit(base_rate)),
        "_hist": F.coalesce(F.col("_hist"), F.lit(0.0)),
    })
    return _with_features(joined)


def _log_loss(scored: DataFrame, p) -> float:
    eps = 1e-15
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("label") * F.log(q) + (1 - F.col("label")) * F.log(1 - q))
    mean = scored.agg(F.avg(loss)).first()[0]
    return float("nan") if mean is None else float(mean)  # nothing to judge by


def completion_propensity(facts: DataFrame, open_orders: DataFrame) -> PropensityResult:
    """Train on labeled facts (held-out fifth excluded) and score ``open_orders``."""
    labeled = labeled_facts(facts)
    train = labeled.filter(~_is_holdout(F.col("order_id")))
    holdout = labeled.filter(_is_holdout(F.col("order_id")))
    known = train.agg(F.avg("label")).first()[0]
    if known is None:  # nothing to learn from
        unknown = open_orders.filter(F.col("status").isin(*OPEN_STATUSES)).select("order_id", F.lit(None).cast("double").alias("p_completed"))
        if labeled.isEmpty():
            return PropensityResult(unknown, None, None, None, None)
        known = labeled.agg(F.avg("label")).first()[0]
        return PropensityResult(unknown.withColumn("p_completed", F.lit(float(known))), None, None, float(known), None)
    base_rate = float(known)

    encoding = train.groupBy("customer_id").agg(
        ((F.sum("label") + F.lit(SMOOTHING * base_rate)) / (F.count(F.lit(1)) + F.lit(SMOOTHING))).alias("_enc"),
        F.count(F.lit(1)).cast("double").alias("_hist"),
    )
    # Training rows use a leave-one-out encoding so no row sees its own label.
    loo = train.join(encoding, "customer_id").withColumns({
        "_enc": (F.col("_enc") * (F.col("_hist") + SMOOTHING) - F.col("label")) / (F.col("_hist") - 1 + SMOOTHING),
        "_hist": F.col("_hist") - 1,
    })
    shared_dir(facts.sparkSession)
    train_x = _with_features(loo).checkpoint()  # read once per candidate model
    holdout_x = _features(holdout, encoding, base_rate)

    stages = [
        StringIndexer(inputCol="currency", outputCol="currency_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["currency_idx"], outputCols=["currency_vec"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["currency_vec", "customer_rate", "customer_history", "log_usd", "month", "weekday"],
            outputCol="features",
        ),
    ]
    # Choose the regularization on a validation slice of the training split.
    inner_fit = train_x.filter(F.pmod(F.xxhash64("order_id", F.lit(7)), F.lit(5)) != 0)
    inner_val = train_x.filter(F.pmod(F.xxhash64("order_id", F.lit(7)), F.lit(5)) == 0)
    if inner_fit.isEmpty():
        inner_fit = train_x
    best = None
    for reg in REG_GRID:
        model = _fitted(stages, reg, inner_fit)
        loss = _log_loss(model.transform(inner_val), _p1())
        if best is None or loss < best[0]:
            best = (loss, reg)
    reg = best[1]
    model = _fitted(stages, reg, train_x)

    holdout_loss = _log_loss(model.transform(holdout_x), _p1())
    constant_loss = _log_loss(holdout, F.lit(base_rate))
    scored = model.transform(_features(open_orders.filter(F.col("status").isin(*OPEN_STATUSES)), encoding, base_rate))
    predictions = scored.select("order_id", _p1().alias("p_completed"))
    return PropensityResult(predictions, holdout_loss, constant_loss, base_rate, reg)


def _fitted(stages: list, reg: float, rows: DataFrame) -> PipelineModel:
    """The stages and a regression, fitted to ``rows``.

    The regression is stored and read back: a fresh one holds its training summary and with that the
    session, which can't be sent to tasks once any job of the session has observed metrics.
    """
    fitted = Pipeline(stages=[*stages, LogisticRegression(regParam=reg, elasticNetParam=0.0)]).fit(rows)
    path = new_work_dir(rows.sparkSession, "regression")
    fitted.stages[-1].save(path)
    return PipelineModel([*fitted.stages[:-1], LogisticRegressionModel.load(path)])


def _p1():
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col("probability"))[1]


def customer_value_forecast(dim: DataFrame, facts: DataFrame, horizon_days: int = 90, lookback_days: int = 365) -> DataFrame:
    """Completed USD value each stored customer is expected to bring in the next ``horizon_days``.

    The estimate is the customer's completed value per day over the last
    ``lookback_days`` before the as-of date (the latest fact day), counted from
    their first order when that is more recent, times the horizon.  Customers
    without recent completed orders forecast 0.
    """
    as_of = facts.agg(F.max("order_date")).first()[0]
    if as_of is None:
        return dim.select("customer_id").distinct().select(
            "customer_id", F.lit(None).cast("date").alias("as_of"), F.lit(0).cast("bigint").alias("recent_orders"),
            F.lit(0.0).alias("recent_value_usd"), F.lit(0.0).alias("forecast_usd"),
        )
    start = F.date_sub(F.lit(as_of), lookback_days - 1)
    completed = facts.filter(F.col("status") == F.lit(COMPLETED_STATUS))
    per_customer = facts.groupBy("customer_id").agg(F.min("order_date").alias("_first")).join(
        completed.filter(F.col("order_date") >= start).groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("recent_orders"), F.sum(cents(F.col("usd_amount"))).alias("_value")
        ),
        "customer_id", "left",
    )
    days = F.least(F.lit(lookback_days), F.datediff(F.lit(as_of), F.col("_first")) + 1)
    value = F.coalesce(F.col("_value"), F.lit(0)).cast("double")
    customers = dim.select("customer_id").distinct()
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.lit(as_of).alias("as_of"),
        F.coalesce(F.col("recent_orders"), F.lit(0)).cast("bigint").alias("recent_orders"),
        F.round(value, 2).alias("recent_value_usd"),
        F.round(F.when(days > 0, value / days * F.lit(horizon_days)).otherwise(F.lit(0.0)), 2).alias("forecast_usd"),
    )
