"""Random forest classifier that predicts a transaction's fraud probability."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    nanvl,
    signum,
    try_divide,
    when,
)

from txnwatch.models.features import FEATURE_INPUTS, transaction_features
from txnwatch.operators.transactions import is_fraud, is_labelled
from txnwatch.storage import materialize

# Tree splits only compare values, so extremes can be clamped and nulls imputed below that range.
_MAX_FEATURE_VALUE = 1e15
_MISSING_SENTINEL = -2 * _MAX_FEATURE_VALUE

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 500_000

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def _build_feature_vector(extra: Sequence[str]) -> Column:
    values = (
        feature.cast("double")
        for feature in (*transaction_features(), *map(col, extra))
    )
    clamped = (
        when(
            F.abs(value) > _MAX_FEATURE_VALUE, signum(value) * _MAX_FEATURE_VALUE
        ).otherwise(coalesce(value, lit(_MISSING_SENTINEL)))
        for value in values
    )
    return array_to_vector(
        array(*(nanvl(value, lit(_MISSING_SENTINEL)) for value in clamped))
    )


@dataclass(frozen=True)
class FraudModel:
    """A random forest trained on ``transaction_features`` and the ``extra`` columns."""

    forest: RandomForestClassificationModel
    extra: Sequence[str] = ()

    @classmethod
    def train(
        cls,
        transactions: DataFrame,
        extra: Sequence[str] = (),
        num_trees: int = 32,
        max_depth: int = 7,
    ) -> "FraudModel":
        """Train on the labelled rows of already deduplicated transactions.

        Bootstrap sampling depends on row position, so the training data is partitioned and sorted
        by id only. This makes the model deterministic across clusters and task retries.
        If no rows are labelled, the model predicts a probability of 0.5 for every transaction.
        """
        labelled = materialize(
            transactions.filter(is_labelled()).select(
                "transaction_id", "is_fraud", *FEATURE_INPUTS, *extra
            )
        )
        if not (row_count := labelled.count()):
            placeholder_labels = transactions.sparkSession.range(2).toDF("is_fraud")
            labelled = labelled.unionByName(
                placeholder_labels, allowMissingColumns=True
            )
        label = (
            col("is_fraud")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        training_data = (
            labelled.repartition(
                _MIN_PARTITIONS + row_count // _ROWS_PER_PARTITION, "transaction_id"
            )
            .sortWithinPartitions("transaction_id")
            .select(label, _build_feature_vector(extra).alias("features"))
        )
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=5,
            featureSubsetStrategy="0.5",
            bootstrap=row_count > 0,
            seed=7,
        )
        return cls(classifier.fit(training_data), extra)

    @classmethod
    def load(cls, path: str, extra: Sequence[str] = ()) -> "FraudModel":
        return cls(RandomForestClassificationModel.load(path), extra)

    def save(self, path: str) -> None:
        self.forest.save(path)

    def score(self, df: DataFrame, output_col: str = "fraud_probability") -> DataFrame:
        """Add a non-null fraud probability column to a batch or streaming DataFrame."""
        scored = self.forest.transform(
            df.withColumn("features", _build_feature_vector(self.extra))
        )
        return scored.select(
            *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
        )


def evaluate_scores(
    scored: DataFrame, score_col: str = "fraud_probability"
) -> DataFrame:
    """Return one row of ranking and calibration metrics for the predicted probabilities.

    ``auc`` is the probability that a random fraud outscores a random non-fraud, with ties counting
    half. Scores are truncated to four decimals for this metric, so at most 10,001 rows are sorted.
    """
    score = col(score_col)
    positives = col("frauds")
    negatives = col("others")
    bins = (
        scored.filter(is_labelled())
        .groupBy(floor(score * 10_000).alias("bin"))
        .agg(
            count_if(is_fraud()).alias("frauds"),
            count_if(~is_fraud()).alias("others"),
            F.sum(score).alias("expected"),
            F.sum(F.pow(score - col("is_fraud"), 2)).alias("squared_error"),
        )
        .withColumn(
            "beaten", F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
        )
    )
    labelled_count = F.sum(positives + negatives)
    concordant_per_positive = try_divide(
        F.sum(positives * col("beaten")), F.sum(positives)
    )
    return bins.agg(
        coalesce(labelled_count, lit(0)).alias("labelled"),
        try_divide(F.sum(positives), labelled_count).alias("fraud_share"),
        try_divide(F.sum("expected"), labelled_count).alias("mean_probability"),
        try_divide(concordant_per_positive, F.sum(negatives)).alias("auc"),
        try_divide(F.sum("squared_error"), labelled_count).alias("brier_score"),
    )
