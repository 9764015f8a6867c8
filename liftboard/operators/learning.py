"""Logistic regression model used for predictions, trained and scored with MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard.sources.scratch import materialize

# Categorical values are hashed into this many buckets, so no vocabulary is needed and no value is dropped.
NUM_HASHED_FEATURES = 2**17
CELLS_PER_TASK = 500_000
SCORE_DECIMALS = 6


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(df)


@dataclass(frozen=True)
class ProbabilityModel:
    """Logistic regression with an intercept, a weight per numeric feature and one per string or boolean value.

    If the label or all features are constant, no regression is fitted and ``share``, the smoothed base rate, is used.
    """

    features: Sequence[str]
    share: float
    regression: LogisticRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label: str,
        features: Sequence[str],
        penalty: float = 4.0,
    ) -> "ProbabilityModel":
        """Fit the model. The L2 ``penalty`` shrinks the weights of rare values most and weakens as the data grows.

        Examples with identical features and label are first aggregated into weighted rows. Features have low
        cardinality, so each iteration scans this small table instead of the full training set.
        """
        weighted_examples = materialize(
            examples.groupBy(
                *features, F.col(label).cast("double").alias("label")
            ).count()
        )
        n_rows, n_examples, n_positive, features_vary = weighted_examples.agg(
            F.count("*"),
            F.expr("coalesce(sum(count), 0)"),
            F.expr("coalesce(sum(count * label), 0)"),
            F.min(F.struct(*features)) < F.max(F.struct(*features)),
        ).first()
        base_rate = (n_positive + 0.5) / (n_examples + 1)
        if n_positive in (0, n_examples) or not features_vary:
            return cls(features, base_rate)

        # A deterministic summation order keeps the scores independent of the input partitioning.
        sorted_examples = weighted_examples.repartition(
            math.ceil(n_rows / CELLS_PER_TASK), *features
        ).sortWithinPartitions(weighted_examples.columns)
        estimator = LogisticRegression(
            weightCol="count", regParam=penalty / n_examples, standardization=False
        )
        return cls(
            features,
            base_rate,
            estimator.fit(_with_feature_vector(sorted_examples, features)),
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``. Null features do not contribute to the log-odds."""
        if self.regression is None:
            return df.withColumn(output_col, F.lit(round(self.share, SCORE_DECIMALS)))
        scored = self.regression.transform(_with_feature_vector(df, self.features))
        positive_probability = vector_to_array(F.col("probability"))[1]
        return scored.select(
            *df.columns, F.round(positive_probability, SCORE_DECIMALS).alias(output_col)
        )
