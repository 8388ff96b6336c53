"""Models learned from the event log: per-priority price rates and delivery time.

Both fit on executors: the rate fit is one grouped aggregate, and the delivery
model is a Spark ML pipeline whose training passes are distributed aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.functions import event_time, stage_name, stage_position
from shipflow.schema import DELIVERED_IDX, STAGES
from shipflow.session import checkpoint_root


def revenue_rate_fit(events: DataFrame) -> DataFrame:
    """Least-squares price per kilogram through the origin, per priority text.

    rate = sum(weight * revenue) / sum(weight^2) over rows with finite, non-NULL
    weight and revenue and a positive weight.
    """
    usable = events.where(
        F.col("weight").isNotNull()
        & F.col("revenue").isNotNull()
        & ~F.isnan("weight")
        & ~F.isnan("revenue")
        & (F.col("weight") > 0)
    )
    return usable.groupBy("priority").agg(
        (F.sum(F.col("weight") * F.col("revenue")) / F.sum(F.col("weight") * F.col("weight"))).alias("rate"),
        F.count(F.lit(1)).alias("rows"),
    )


CATEGORICAL_FEATURES = ("origin", "destination", "priority")
# Ridge strengths tried; a validation split picks one, so noise-only features shrink away.
REG_PARAMS = (0.01, 0.1, 1.0, 10.0, 100.0)


def _attribute_measures() -> list:
    return [
        *[F.max(F.lower(F.trim(c))).alias(c) for c in CATEGORICAL_FEATURES],
        F.max(F.when(~F.isnan("weight"), F.col("weight"))).alias("weight"),
    ]


def shipment_attributes(events: DataFrame) -> DataFrame:
    """Per shipment: one value of each fixed attribute.

    Category text is trimmed and lower-cased so case and space variants of one
    city or priority count as one level; the greatest value is kept, for
    determinism, and a NaN weight is ignored.
    """
    return events.where(F.col("shipment_id").isNotNull()).groupBy("shipment_id").agg(*_attribute_measures())


def shipment_profiles(events: DataFrame) -> DataFrame:
    """Per shipment, in one aggregate: attributes, highest stage, creation and delivery times,
    and lead hours when both times exist."""
    pos = stage_position("status")
    t = event_time("timestamp")
    last = len(STAGES) - 1
    return (
        events.where(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(
            *_attribute_measures(),
            F.max(pos).alias("stage_idx"),
            F.min(F.when(pos == 0, t)).alias("created_time"),
            F.min(F.when(pos == last, t)).alias("delivered_time"),
        )
        .withColumn(
            "lead_hours",
            (F.unix_micros("delivered_time") - F.unix_micros("created_time")) / F.lit(3_600_000_000.0),
        )
    )


def delivery_training_set(events: DataFrame) -> DataFrame:
    """Delivered shipments with their attributes and hours from creation to delivery."""
    return _training_rows(shipment_profiles(events))


def _training_rows(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("lead_hours").isNotNull()).select(
        "shipment_id", *CATEGORICAL_FEATURES, "weight", F.col("lead_hours").alias("label")
    )


def _pipeline(seed: int = 7):
    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

    # One pass indexes all three category columns.
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL_FEATURES),
        outputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    imputer = Imputer(inputCols=["weight"], outputCols=["weight_filled"], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES] + ["weight_filled"], outputCol="features"
    )
    regression = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0)
    tuned = TrainValidationSplit(
        estimator=regression,
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, list(REG_PARAMS)).build(),
        evaluator=RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse"),
        trainRatio=0.8,
        seed=seed,
        parallelism=len(REG_PARAMS),
    )
    return Pipeline(stages=[indexer, encoder, imputer, assembler, tuned])


def _fillna_categories(df: DataFrame) -> DataFrame:
    return df.fillna({c: "(none)" for c in CATEGORICAL_FEATURES})


def fit_delivery_time_model(events: DataFrame):
    """Fit a ridge model of lead hours on origin, destination, priority and weight."""
    return _fit(_training_rows(shipment_profiles(events)))


def _fit(training: DataFrame):
    """Fit on the training rows, cached (memory and disk) for the duration of the fit,
    since every pipeline stage and validation fit passes over them again.
    Returns None when there is nothing to learn from."""
    from pyspark import StorageLevel

    train = _fillna_categories(training).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if train.isEmpty():
            return None
        return _pipeline().fit(train)
    finally:
        train.unpersist()


def delivery_time_model(events: DataFrame) -> DataFrame:
    """Train on delivered shipments and predict hours from creation to delivery for in-flight ones.

    Returns one row per active shipment: its stage, attributes and predicted lead
    hours, which are NULL when no delivered shipment exists to learn from. Both
    sets come from one per-shipment aggregate, checkpointed to the shared
    checkpoint folder so the log is grouped by shipment once.
    """
    checkpoint_root(events.sparkSession)
    profiles = shipment_profiles(events).checkpoint()
    model = _fit(_training_rows(profiles))
    in_flight = _fillna_categories(
        profiles.where(F.col("stage_idx") < DELIVERED_IDX).withColumn("status", stage_name("stage_idx"))
    )
    if model is None:
        scored = in_flight.withColumn("prediction", F.lit(None).cast(T.DoubleType()))
    else:
        scored = model.transform(in_flight)
    return scored.select(
        "shipment_id",
        "status",
        *CATEGORICAL_FEATURES,
        "weight",
        F.col("prediction").alias("predicted_lead_hours"),
    )


def evaluate_delivery_time_model(events: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """Held-out root mean squared error of the model, and of always predicting the training mean."""
    from pyspark.ml.evaluation import RegressionEvaluator

    from pyspark import StorageLevel

    data = _fillna_categories(delivery_training_set(events)).where(F.col("label").isNotNull())
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = data.randomSplit([1.0 - test_fraction, test_fraction], seed)
        model = _pipeline(seed).fit(train)
        rmse = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(
            model.transform(test)
        )
        mean = train.select(F.avg("label")).first()[0]
        baseline = test.select(F.sqrt(F.avg(F.pow(F.col("label") - F.lit(mean), 2)))).first()[0]
    finally:
        data.unpersist()
    return rmse, baseline
