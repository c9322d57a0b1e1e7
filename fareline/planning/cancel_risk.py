"""Predicts at booking time whether an order will be cancelled."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, weekday, when

from fareline.functions.places import province, ward
from fareline.functions.statuses import is_cancelled, is_completed
from fareline.functions.times import parse_time
from fareline.operators.unions import union_all
from fareline.sources.warehouse import Warehouse
from fareline.workspace import stage

# Columns available at booking time. The driver and end time are excluded to prevent target leakage.
BOOKING_COLUMNS = ("service_name", "payment_method", "pickup_city", "pickup_address")

NUM_HASH_FEATURES = 2**14

# L2 penalty strength. It halves the coefficient of a feature value seen on about 100 orders.
REGULARIZATION_STRENGTH = 15.0

# More iterations still change the coefficients of rare values, but no longer improve held-out accuracy.
MAX_ITERATIONS = 20


def get_labelled_orders(orders: DataFrame) -> DataFrame:
    """Return one labelled row per completed or `cancelled` order whose rows agree on status and a valid create time."""
    outcome = struct("create_time", "status")
    return (
        orders.filter("order_id != ''")
        .groupBy("order_id")
        .agg(
            F.min(outcome).alias("verdict"),
            F.max(outcome).alias("other_verdict"),
            F.min(struct(*BOOKING_COLUMNS)).alias("booking"),
        )
        .filter("verdict = other_verdict")
        .select("order_id", "verdict.*", "booking.*")
        .filter(is_completed() | is_cancelled())
        .withColumns(
            {"created_at": parse_time(col("create_time")), "cancelled": is_cancelled()}
        )
        .filter("created_at IS NOT NULL")
        .drop("create_time", "status")
    )


def train(labelled_orders: DataFrame, warehouse: Warehouse) -> None:
    """Fit a model and save it as a new release, which becomes the one that `load` returns.

    The model is a logistic regression on hashed features, so it needs no vocabulary and handles unseen values.
    Orders with the same features and label form one weighted example, so iteration cost does not grow with history.
    """
    features = _build_feature_columns()
    observed = labelled_orders.withColumns(features).select(
        col("cancelled").cast("double"), *features
    )
    # One featureless example per class keeps the fit finite when the training data is empty or has a single class.
    prior = labelled_orders.sparkSession.sql(
        "SELECT * FROM VALUES (0D), (1D) AS prior(cancelled)"
    )
    examples = stage(union_all([observed, prior]).groupBy(observed.columns).count())
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        labelCol="cancelled",
        weightCol="count",
        regParam=REGULARIZATION_STRENGTH / examples.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    with warehouse.release("cancel_risk_model") as release:
        Pipeline(stages=[hasher, regression]).fit(examples).save(release.path("model"))


def load(warehouse: Warehouse) -> PipelineModel:
    """Load the most recently trained model."""
    return PipelineModel.load(
        warehouse.latest_release("cancel_risk_model").path("model")
    )


def score(model: PipelineModel, bookings: DataFrame) -> DataFrame:
    """Add `risk` to rows with `created_at` and the `BOOKING_COLUMNS`, such as staged orders."""
    predictions = model.transform(bookings.withColumns(_build_feature_columns()))
    return predictions.select(
        *bookings.columns, vector_to_array("probability")[1].alias("risk")
    )


def _build_feature_columns() -> dict[str, Column]:
    hour = F.hour("created_at").cast("string")
    return {
        "_hour": hour,
        "_weekend_hour": when(weekday("created_at") >= 5, hour),
        "_service": col("service_name"),
        "_payment": col("payment_method"),
        "_province": province(col("pickup_city")),
        "_ward": ward("pickup_address"),
    }
