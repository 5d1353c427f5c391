"""A Spark ML bag-of-words classifier, with model persistence and evaluation reports.

Feature hashing keeps the model size independent of the data, and naive Bayes trains in a single
aggregation, whereas a regression would need dozens of passes over the data.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.logic import first_match
from grantloom.sinks.store import TableStore

TRAIN, TEST, NEW = "train", "test", "new"

# Hash collisions become common as the vocabulary nears this size. The model stores this many values per label.
NUM_HASH_FEATURES = 2**18
# Most features are never used, so standard add-one smoothing would overwhelm a small training set.
_SMOOTHING_WORDS = 1600


def data_split(label_col: str, is_holdout: Column) -> Column:
    """Assign unlabelled rows to ``NEW``, labelled holdout rows to ``TEST`` and the rest to ``TRAIN``."""
    return first_match(
        (F.isnull(label_col), NEW), (is_holdout, TEST), default=TRAIN
    ).alias("data_split")


@dataclass(frozen=True)
class TextClassifier:
    """Predicts label probabilities for ``text``. Without training rows, ``model`` is None and predictions are null."""

    model: PipelineModel | None

    @classmethod
    def train(
        cls, examples: DataFrame, hash_width: int = NUM_HASH_FEATURES
    ) -> TextClassifier:
        """Fit a model to examples with ``text``, string ``label`` and ``weight`` columns.

        Words are hashed into ``hash_width`` features; set it to several times the vocabulary size.
        """
        if examples.isEmpty():
            return cls(None)
        indexer = StringIndexer(inputCol="label", outputCol="label_no").fit(examples)
        tokenizer = RegexTokenizer(
            inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}_]+", gaps=False
        )
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=hash_width, binary=True
        )
        naive_bayes = NaiveBayes(
            labelCol="label_no",
            weightCol="weight",
            smoothing=_SMOOTHING_WORDS / hash_width,
        )
        nb_model = naive_bayes.fit(
            hashing_tf.transform(tokenizer.transform(indexer.transform(examples)))
        )
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        )
        return cls(PipelineModel([tokenizer, hashing_tf, nb_model, label_converter]))

    @classmethod
    def load(cls, store: TableStore, name: str) -> TextClassifier:
        """Load the latest model published under ``name``."""
        path = store.read(f"{name}_report").first()["model_path"]
        return cls(path and PipelineModel.load(path))

    def publish(self, store: TableStore, name: str, report: DataFrame) -> None:
        """Save the model to a new directory, then publish the one-row ``report`` with its ``model_path``."""
        path = None
        if self.model:
            path = f"{store.path(f'{name}_models')}/{uuid.uuid4().hex}"
            self.model.save(path)
        store.replace(
            f"{name}_report",
            report.withColumn("model_path", F.lit(path).cast("string")),
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the ``predicted`` label for each ``text``, and a ``probabilities`` map keyed by label."""
        if not self.model:
            return rows.selectExpr(
                "*",
                "string(NULL) AS predicted",
                "CAST(NULL AS map<string, double>) AS probabilities",
            )
        labels = F.lit(self.model.stages[-1].getLabels())
        probabilities = F.map_from_arrays(labels, vector_to_array(F.col("probability")))
        return self.model.transform(rows).select(
            *rows.columns, "predicted", probabilities.alias("probabilities")
        )


def weighted_mean_probability(label: str) -> Column:
    """Return the weighted mean probability of ``label`` over scored examples, or 0 if it was not seen in training."""
    probability = F.when(
        F.isnotnull("probabilities"),
        F.coalesce(F.col("probabilities")[label], F.lit(0.0)),
    )
    return F.sum(probability * F.col("weight")) / F.sum("weight")


def build_accuracy_report(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Report test accuracy alongside the majority-class baseline."""
    label_counts = predictions.groupBy(F.col(label_col).alias("label")).agg(
        F.expr(f"count_if(data_split = '{TRAIN}') AS trained"),
        F.expr(f"count_if(data_split = '{TEST}') AS tested"),
        F.expr(
            f"count_if(data_split = '{TEST}' AND {label_col} = {prediction_col}) AS correct"
        ),
    )
    return label_counts.where("label IS NOT NULL").selectExpr(
        "coalesce(sum(trained), 0) AS train_rows",
        "coalesce(sum(tested), 0) AS test_rows",
        "try_divide(sum(correct), sum(tested)) AS accuracy",
        "try_divide(min_by(tested, struct(-trained, label)), sum(tested)) AS commonest_accuracy",
    )
