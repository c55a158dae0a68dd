"""Linear models over bag-of-terms features, trained with MLlib and saved to a versioned folder.

Feature hashing avoids building a vocabulary, and unseen terms need no special handling.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stayframe.storage.folders import VersionedFolder
from stayframe.workspace import materialize

HOLDOUT_MODULUS = 5


def is_held_out(id_column: str = "id") -> Column:
    """Return whether a row is in the holdout set, which is excluded from training and used for evaluation."""
    return (col(id_column) % HOLDOUT_MODULUS == 0).alias("is_held_out")


class TermModel(ABC):
    """Base class for models that are saved at `location` and score the string array column `terms`.

    `penalty` is the L2 regularization weight relative to the summed loss, so its effect decreases as
    the training set grows. Terms are hashed into `n_features` buckets. More buckets reduce collisions,
    but every task sends one value per bucket on each training iteration.
    """

    def __init__(
        self, spark: SparkSession, location: str, *, penalty: float, n_features: int
    ):
        self.folder = VersionedFolder(spark, location)
        self.penalty = penalty
        self.n_features = n_features

    def train(self, train_df: DataFrame) -> None:
        """Fit on `terms` and a numeric `label`, and replace the saved model."""
        train_df = materialize(train_df.select("terms", col("label").cast("double")))
        n_rows, min_label, max_label = train_df.agg(
            count("*"), F.min("label"), F.max("label")
        ).first()
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=self.n_features,
                binary=True,
            )
        ]
        if n_rows and self._can_learn(min_label, max_label):
            stages.append(
                self._estimator(
                    regParam=self.penalty / n_rows,
                    standardization=False,
                    maxIter=40,
                    tol=1e-4,
                )
            )
        with self.folder.publish() as path:
            Pipeline(stages=stages).fit(train_df).save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Apply the saved model, replacing the `terms` column with `score`."""
        model = PipelineModel.load(self.folder.latest())
        is_fitted = len(model.stages) > 1
        return model.transform(df).select(
            *df.drop("terms").columns, self._score(is_fitted).alias("score")
        )

    @abstractmethod
    def _can_learn(self, min_label: float, max_label: float) -> bool:
        """Return whether a model can be fitted to labels in this range."""

    @abstractmethod
    def _estimator(self, **params) -> Estimator:
        """Create the MLlib estimator."""

    @abstractmethod
    def _score(self, is_fitted: bool) -> Column:
        """Build the score expression from the fitted model's output columns."""


class TermClassifier(TermModel):
    """Predicts the probability that the label is 1, or 0.5 unless the training data had both classes."""

    def _can_learn(self, min_label: float, max_label: float) -> bool:
        return min_label < max_label

    def _estimator(self, **params) -> Estimator:
        return LogisticRegression(**params)

    def _score(self, is_fitted: bool) -> Column:
        return vector_to_array(col("probability"))[1] if is_fitted else lit(0.5)


class TermRegressor(TermModel):
    """Predicts the expected label, or null if the training data was empty."""

    def _can_learn(self, min_label: float, max_label: float) -> bool:
        return True

    def _estimator(self, **params) -> Estimator:
        return LinearRegression(solver="l-bfgs", **params)

    def _score(self, is_fitted: bool) -> Column:
        return col("prediction") if is_fitted else lit(None).cast("double")
