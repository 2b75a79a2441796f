"""Logistic regression on hashed terms, used as the baseline for a fine-tuned chat model.

Feature hashing keeps the model size constant, and MLlib aggregates gradients across the cluster.
Class weights compensate for class imbalance, so no downsampling is needed.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.columns import map_lookup
from triage_prep.functions.evidence import hash_evidence_features
from triage_prep.operators.distributions import count_by_value
from triage_prep.schemas import LABELS

FEATURES = "features"
NUM_HASH_FEATURES = 2**14

# Training stops when the gradient, or the improvement over the last 20 iterations, is at most this
# fraction of the loss. There are no other stopping criteria.
TOLERANCE = 1e-2

# Each task sends a full gradient per iteration, so it needs enough examples to amortise that cost.
MIN_EXAMPLES_PER_TASK = 5_000

# A task's examples are cached or spilled as a unit, at roughly 600 bytes per example.
MAX_EXAMPLES_PER_TASK = 500_000

# MLlib allocates and accumulates a full gradient per block of examples (1 MB by default).
BLOCK_MB = 8.0

# L2 penalty in units of one example's loss, so regularisation weakens as the dataset grows.
PENALTY = 5.0

# Further digits are non-deterministic because they depend on task completion order.
CONFIDENCE_DIGITS = 3


@dataclass(frozen=True)
class TriageClassifier:
    """A classifier trained on the features produced by ``with_features``."""

    model: LogisticRegressionModel

    @classmethod
    def fit(cls, examples: DataFrame) -> "TriageClassifier":
        """Fit ``actual`` on ``features``. Scans ``examples`` three times, so materialise it first."""
        class_counts = examples.agg(*count_by_value("actual", LABELS)).first().asDict()
        minority_count = min(
            (count for count in class_counts.values() if count), default=1
        )
        class_weights = {
            label: minority_count / max(count, 1)
            for label, count in class_counts.items()
        }
        weighted = examples.select(
            FEATURES,
            (F.array_position(F.lit(list(LABELS)), F.col("actual")) - 1).alias("label"),
            map_lookup(F.col("actual"), class_weights).alias("weight"),
        )
        # Add one empty text per class so the model has all three, even if the examples lack some.
        placeholders = examples.sparkSession.range(len(LABELS), numPartitions=1).select(
            F.lit("").alias("input"),
            F.col("id").alias("label"),
            F.lit(1.0).alias("weight"),
        )
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=PENALTY / (len(LABELS) * minority_count),
            standardization=False,
            tol=TOLERANCE,
            maxIter=2**31 - 1,
            maxBlockSizeInMB=BLOCK_MB,
        )
        num_partitions = sum(class_counts.values()) // MIN_EXAMPLES_PER_TASK + 1
        return cls(
            estimator.fit(
                weighted.unionByName(with_features(placeholders)).coalesce(
                    num_partitions
                )
            )
        )

    @classmethod
    def load(cls, path: str) -> "TriageClassifier":
        """Load a model written by ``save``."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        self.model.write().overwrite().save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the ``predicted`` class and its ``confidence``."""
        confidence = F.array_max(vector_to_array("probability"))
        return self.model.transform(df).select(
            *[name for name in df.columns if name != FEATURES],
            F.lit(list(LABELS))[F.col("prediction").cast("int")].alias("predicted"),
            F.round(confidence, CONFIDENCE_DIGITS).alias("confidence"),
        )


def with_features(df: DataFrame) -> DataFrame:
    """Replace the event text ``input``, which may be empty or free-form, with hashed ``features``."""
    return df.withColumn(
        FEATURES, hash_evidence_features(F.col("input"), NUM_HASH_FEATURES)
    ).drop("input")


def compute_num_partitions(num_examples: int, cores: int) -> int:
    """Return the number of equal-sized partitions that avoids idle cores in training iterations."""
    task_waves = num_examples // (cores * MAX_EXAMPLES_PER_TASK) + 1
    return min(num_examples // MIN_EXAMPLES_PER_TASK + 1, task_waves * cores)
