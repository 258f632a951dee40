"""Predict a user's propensity to order a product from subscriber labels alone."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.filesystem import Location
from orderloom.operators.features import get_latest_features, bucketize_label
from orderloom.operators.history import distinct_pairs
from orderloom.operators.users import distinct_users
from orderloom.output import Output
from orderloom.plans.scratch import cached, frees_scratch, materialize
from orderloom.recommend.popularity import get_top_product_codes
from orderloom.sources.datasets import LABEL_LINES, ORDER_RECORDS, TEST_ROWS, Locations
from orderloom.sources.labels import STANDARD_LABEL_LAYOUT, LabelLayout, parse_labels

# Label values are hashed into this many features, which avoids building a vocabulary.
_N_HASHED_FEATURES = 1 << 13

# L2 penalty on the summed loss, so its effect decreases as the training set grows.
_REGULARIZATION = 10.0


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression on a user's bucketized ``features``."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, users: DataFrame, folder: str) -> "PropensityModel":
        """Fit a model that predicts ``has_ordered`` from ``features``, and save it to ``folder``."""
        label = F.col("has_ordered").cast("int").alias("label")
        # Laplace smoothing: one empty example per class keeps the odds finite if a class is absent.
        prior = users.sparkSession.range(2, numPartitions=1).selectExpr(
            "array()", "int(id)"
        )
        labelled = users.select("features", label).union(prior)
        examples = _with_hashed_features(labelled).select("hashed", "label")
        with cached(examples):
            estimator = LogisticRegression(
                featuresCol="hashed",
                regParam=_REGULARIZATION / examples.count(),
                standardization=False,
                maxIter=30,
                tol=1e-4,
            )
            model = estimator.fit(examples)
        model.write().overwrite().save(folder)
        return cls(model)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PropensityModel":
        """Load a saved model."""
        return cls(LogisticRegressionModel.read().session(spark).load(folder))

    def score(self, users: DataFrame) -> DataFrame:
        """Add ``score``, the order probability predicted from ``features``."""
        score = vector_to_array(F.col("probability"))[1].alias("score")
        return self.regression.transform(_with_hashed_features(users)).select(
            *users.columns, score
        )


@frees_scratch
def label_propensity_scores(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    layout: LabelLayout = STANDARD_LABEL_LAYOUT,
) -> DataFrame:
    """Predict from label features which users order the best seller, for cold-start targeting.

    Trains a logistic regression on labelled users outside the test set and scores those in it.
    Writes ``model`` and ``scores``, and reports the area under the ROC curve.
    """
    writer = Output(spark, output)
    orders = ORDER_RECORDS.read(spark, data)
    target_product = F.lit(
        next(iter(get_top_product_codes(distinct_pairs(orders), 1)), None)
    ).cast("string")
    buyers = distinct_users(orders.filter(F.col("product_code") == target_product))
    test_users = distinct_users(TEST_ROWS.read(spark, data))
    users = materialize(
        get_latest_features(parse_labels(LABEL_LINES.read(spark, data), layout))
        .join(buyers.withColumn("has_ordered", F.lit(True)), "user_no", "left")
        .join(test_users.withColumn("in_test", F.lit(True)), "user_no", "left")
        .fillna(False)
    )

    model = PropensityModel.fit(users.filter(~F.col("in_test")), writer.path("model"))
    scored = model.score(users.filter("in_test"))
    scores = writer.store(
        "scores",
        scored.select(
            "user_no", target_product.alias("product_code"), "has_ordered", "score"
        ),
    )
    writer.report(area_under_roc=_area_under_roc(scores))
    return scores


def _with_hashed_features(users: DataFrame) -> DataFrame:
    """Add ``hashed``, a sparse vector encoding each feature's index and bucketized value."""
    tokens = F.transform(
        "features", lambda value, i: F.concat_ws("=", i, bucketize_label(value))
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="hashed", numFeatures=_N_HASHED_FEATURES
    )
    return hashing_tf.transform(users.withColumn("tokens", tokens))


def _area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC, or None unless both classes are present."""
    labelled = scores.select(
        "score", F.col("has_ordered").cast("double").alias("label")
    )
    if tuple(labelled.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
