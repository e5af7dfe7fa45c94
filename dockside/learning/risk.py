"""Logistic regression on categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dockside.functions.expressions import alias_exprs
from dockside.sources.scratch import create_scratch_folder, stage_with_metrics

_HASH_BUCKETS = 2**13
_CELLS_PER_TASK = 100_000
_MAX_ITERATIONS = 25


@dataclass(frozen=True)
class RiskModel:
    """Probability model for a binary outcome. Null or unseen feature values have no effect."""

    base_rate: float
    regression: PipelineModel | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        outcome: str,
        usual_effect: float,
    ) -> "RiskModel":
        """Fit to a boolean outcome, falling back to the base rate if either class is missing.

        `usual_effect` is the standard deviation, in log odds, of a normal prior on each
        coefficient. It shrinks estimates for rare feature values towards the average.

        Identical examples are aggregated into weighted rows first, so the optimiser iterates over
        distinct value combinations rather than all rows.
        """
        counts = examples.groupBy(
            *feature_cols, *alias_exprs(label=f"double({outcome})")
        ).count()
        weighted_examples, metrics = stage_with_metrics(
            counts, cells="count(*)", total="sum(count)", positive="sum(count * label)"
        )
        total_count = metrics["total"]
        positive_count = metrics["positive"]
        if not total_count or positive_count in (0, total_count):
            return cls(positive_count / total_count if total_count else 0.0, None)

        hasher = FeatureHasher(
            inputCols=list(feature_cols),
            categoricalCols=list(feature_cols),
            numFeatures=_HASH_BUCKETS,
            outputCol="features",
        )
        l2_penalty = 1 / (usual_effect**2 * total_count)
        regression = LogisticRegression(
            weightCol="count",
            regParam=l2_penalty,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        training = weighted_examples.repartition(
            ceil(metrics["cells"] / _CELLS_PER_TASK)
        )
        # A newly fitted model references its session, which can't be serialized to executors once
        # it has observed metrics. Saving and reloading the model drops that reference.
        model_dir = create_scratch_folder(examples.sparkSession, "model") / "regression"
        regression.fit(hasher.transform(training)).save(model_dir.path)
        stages = [hasher, LogisticRegressionModel.load(model_dir.path)]
        return cls(positive_count / total_count, PipelineModel(stages))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's predicted probability as `output_col`."""
        if self.regression is None:
            return df.withColumn(output_col, lit(self.base_rate))
        probability = vector_to_array("probability")[1]
        return self.regression.transform(df).select(
            *df.columns, probability.alias(output_col)
        )
