"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon behind the features is learned from the labels, so it works in any language. Training the
trees on features from a lexicon fitted to the same labels would cause target leakage, so the examples
are split into folds and each fold is featurized with a lexicon fitted on the other folds.
The last fold is held out from tree training and used to calibrate margins into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantloom.llm.documents import select_with_key, flatten_doc
from grantloom.llm.joins import is_broadcastable
from grantloom.llm.tokens import (
    HASH_BASES,
    RollingHash,
    iter_block_slices,
    hash_tokens,
    iter_text_blocks,
    to_utf8_bytes,
)
from grantloom.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    TermWeights,
    WordBlock,
    compute_dense_features,
)
from grantloom.workspace import materialize

TOXICITY_THRESHOLD = 0.5
MAX_EXAMPLES = 50_000

_N_FOLDS = 5
_CALIBRATION_FOLD = _N_FOLDS - 1
_ALL_FOLDS = _N_FOLDS
_MIN_TERM_WEIGHT = 0.2
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 40
_NEAR_DUPLICATE_THRESHOLD = 0.8
_EXAMPLES_PER_TASK = 25_000
_GBT_PARAMS = {
    "maxIter": 20,
    "maxDepth": 3,
    "stepSize": 0.3,
    "maxBins": 128,
    "minInstancesPerNode": 8,
    "seed": 0,
}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model that scores documents from their text alone.

    If the training data lacks a class, ``trees`` is None and every text scores ``toxic_share``. If
    only the calibration fold lacks a class, the score is the trees' uncalibrated probability.
    """

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each row's full text is toxic.

        Null text is scored as an empty string, and an existing ``score`` column is overwritten. Rows are
        scored independently, regardless of id or length, and empty input returns no rows.
        """
        return flatten_doc(self._scored(docs), score=F.col("score"))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return flatten_doc(self._scored(docs).where(F.col("score") < threshold))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        stages = [
            stage for stage in (self.trees, self.calibration) if stage is not None
        ]
        PipelineModel(stages).save(f"{path}/stages")
        lexicon = [
            (part.terms.to_pylist(), part.weights.tolist())
            for part in self.lexicon or ()
        ]
        schema = "toxic_share double, lexicon array<struct<terms: array<string>, weights: array<array<double>>>>"
        spark.createDataFrame([(self.toxic_share, lexicon)], schema).write.parquet(
            f"{path}/lexicon"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        toxic_share, parts = spark.read.parquet(f"{path}/lexicon").first()
        lexicon = (
            Lexicon(*(_build_term_weights(*part) for part in parts)) if parts else None
        )
        return cls(toxic_share, lexicon, *PipelineModel.load(f"{path}/stages").stages)

    def _scored(self, docs: DataFrame) -> DataFrame:
        df = docs.select(F.struct("*").alias("doc"))
        if self.trees is None:
            return df.withColumn("score", F.lit(self.toxic_share))
        features = _extract_features(self.lexicon, F.col("doc.text"), F.lit(_ALL_FOLDS))
        df = _with_margin(
            self.trees, df.withColumn("features", array_to_vector(features))
        )
        if self.calibration is None:
            return df.withColumn("score", vector_to_array(F.col("probability"))[1])
        return self.calibration.transform(df)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model to the documents whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hashing the id; the lexicon includes every
    predictive term in their full texts. Null ids and labels are ignored, and an id with conflicting labels
    is treated as toxic. Exact duplicates count as one example, and near-duplicates share the weight of
    one. Empty input produces a model that always scores 0.
    """
    examples = _build_training_examples(docs, _sample_labels(labels, max_examples))
    fold_totals = (
        examples.groupBy("fold", "label").agg(F.sum("weight").alias("weight")).collect()
    )
    total_weight = sum(row.weight for row in fold_totals)
    toxic_share = sum(row.weight * row.label for row in fold_totals) / (
        total_weight or 1
    )
    if len({row.label for row in fold_totals if row.fold != _CALIBRATION_FOLD}) < 2:
        return ToxicityModel(toxic_share)

    lexicon = _fit_lexicon(examples, toxic_share)
    features = _extract_features(lexicon, F.col("text"), F.col("fold"))
    features_df = materialize(
        examples.select(
            "variant", "fold", "label", "weight", features.alias("features")
        )
    )
    features_df = features_df.withColumn("features", array_to_vector(F.col("features")))

    # Sort so that training is deterministic regardless of input partitioning.
    train_df = features_df.where(F.col("fold") != _CALIBRATION_FOLD).orderBy(
        "variant", "label"
    )
    min_weight_fraction = min(_GBT_PARAMS["minInstancesPerNode"] / total_weight, 0.25)
    gbt = GBTClassifier(
        **_GBT_PARAMS, weightCol="weight", minWeightFractionPerNode=min_weight_fraction
    )
    trees = gbt.fit(train_df.coalesce(math.ceil(total_weight / _EXAMPLES_PER_TASK)))
    if len({row.label for row in fold_totals if row.fold == _CALIBRATION_FOLD}) < 2:
        return ToxicityModel(toxic_share, lexicon, trees)
    holdout_df = _with_margin(
        trees, features_df.where(F.col("fold") == _CALIBRATION_FOLD)
    )
    calibration_df = holdout_df.select("margin", "label", "weight").union(
        _build_calibration_prior(docs.sparkSession)
    )
    # Most non-toxic texts have an identical margin, so aggregate by margin before the fit sorts the rows.
    calibration_df = calibration_df.groupBy("margin").agg(
        F.sum("weight").alias("weight"), F.expr("sum(weight * label) AS toxic")
    )
    calibration_df = calibration_df.withColumn(
        "label", F.col("toxic") / F.col("weight")
    )
    calibration = IsotonicRegression(
        featuresCol="margin", predictionCol="score", weightCol="weight"
    ).fit(calibration_df)
    return ToxicityModel(toxic_share, lexicon, trees, calibration)


def _build_calibration_prior(spark: SparkSession) -> DataFrame:
    """Return a few pseudo-examples that follow the trees' uncalibrated probability curve.

    Real examples are sparse near the decision boundary, where one wrong label would otherwise set a wide range of scores.
    """
    return spark.range(-8, 9, 1, 1).selectExpr(
        "id / 4 AS margin", "1 / (1 + exp(-2 * margin)) AS label", "1d"
    )


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    sampled = valid_labels.where(
        sample_key < max_examples / max(valid_labels.count(), 1)
    ).groupBy("doc_id")
    sampled = sampled.agg(F.expr("double(max(int(toxic)) > 0) AS label"))
    return materialize(sampled.orderBy(sample_key, "doc_id").limit(max_examples))


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate texts per label and assign each a ``weight`` and ``fold``.

    Each text is weighted by the inverse of its near-duplicate count, estimated from how many texts share
    nearly all of its MinHash values. The first MinHash value determines the fold, so near-duplicates
    usually stay together. Otherwise every rare word in a heavily duplicated toxic text would look toxic,
    and the signal would leak across folds. Texts that share only a footer keep their full weight.
    """

    @F.arrow_udf("array<long>")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _sketch(text)
                for block in iter_block_slices(texts)
                for text in to_utf8_bytes(texts[block])
            ],
            pa.list_(pa.int64()),
        )

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if is_broadcastable(df) else df

    labelled = select_with_key(docs, "text").join(broadcast_if_small(labels), "doc_id")
    rank = F.row_number().over(Window.partitionBy("variant", "label").orderBy("doc_id"))
    texts = labelled.withColumn("rank", rank).where("rank = 1")
    texts = materialize(
        texts.select("variant", "label", "text", minhash_udf("text").alias("sketch"))
    )

    shingles = texts.selectExpr(
        "variant", "label", "posexplode(sketch) AS (draw, shingle)"
    )
    shingles = shingles.withColumn(
        "holders", F.count("*").over(Window.partitionBy("label", "draw", "shingle"))
    )
    n_near_duplicates = F.sort_array(F.collect_list("holders"), asc=False)[
        round(_NEAR_DUPLICATE_THRESHOLD * _SKETCH_SIZE) - 1
    ]
    # Multiples of 2**-20 sum exactly in floating point, so the model does not depend on partitioning.
    weight = F.ceil(2**20 / n_near_duplicates) / 2**20
    weights = materialize(
        shingles.groupBy("variant", "label").agg(weight.alias("weight"))
    )
    examples = texts.join(broadcast_if_small(weights), ["variant", "label"])
    return examples.withColumn(
        "fold", F.pmod(F.col("sketch")[0], F.lit(_N_FOLDS)).cast("int")
    ).drop("sketch")


def _sketch(text: bytes) -> np.ndarray:
    """Return the MinHash signature of a text's word shingles."""
    word_hashes = hash_tokens(text.lower().split() or [b""])
    shingle_size = min(_SHINGLE_WORDS, len(word_hashes))
    shingles = RollingHash(word_hashes).windows(
        np.arange(len(word_hashes) - shingle_size + 1), shingle_size
    )
    multipliers = np.cumprod(
        np.full((_SKETCH_SIZE, 1), HASH_BASES[1], np.uint64), axis=0
    )
    chunks = np.array_split(shingles, len(shingles) // 10_000 + 1)
    return np.min([(multipliers * chunk).min(axis=1) for chunk in chunks], axis=0).view(
        np.int64
    )


def _fit_lexicon(examples: DataFrame, toxic_share: float) -> Lexicon:
    """Compute each term's out-of-fold weights, followed by its weight over all folds."""
    partial_counts = examples.mapInArrow(
        _aggregate_term_counts,
        "is_stem boolean, term string, fold int, texts double, toxic double",
    )
    counts = partial_counts.groupBy("is_stem", "term").agg(
        *(
            F.expr(f"sum(IF(fold = {version}, 0, {name})) AS {name}_{version}")
            for version in range(_ALL_FOLDS + 1)
            for name in ("texts", "toxic")
        )
    )
    weights = [
        _weight(F.col(f"toxic_{n}"), F.col(f"texts_{n}"), toxic_share)
        for n in range(_ALL_FOLDS + 1)
    ]
    weighted_terms = counts.where(f"toxic_{_ALL_FOLDS} > 1").select(
        "is_stem", "term", F.array(*weights).alias("weights")
    )
    lexicon_rows = sorted(weighted_terms.where(F.array_max("weights") > 0).collect())

    def select_terms(is_stem: bool) -> TermWeights:
        rows = [row for row in lexicon_rows if row.is_stem == is_stem]
        return _build_term_weights(
            [row.term for row in rows], [row.weights for row in rows]
        )

    return Lexicon(words=select_terms(False), stems=select_terms(True))


def _build_term_weights(terms: list[str], weights: list[list[float]]) -> TermWeights:
    return TermWeights(
        pa.array(terms, pa.string()), np.array(weights).reshape(-1, _ALL_FOLDS + 1)
    )


def _aggregate_term_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield weighted document frequencies, overall and toxic, per block, term and fold."""
    for batch in iter_text_blocks(batches):
        words = WordBlock(batch["text"])
        toxic_weights = pc.multiply(batch["weight"], batch["label"])
        weights = pa.table(
            {"fold": batch["fold"], "texts": batch["weight"], "toxic": toxic_weights}
        )
        for is_stem, tokens in ((False, words.plain), (True, words.stems)):
            doc_terms = (
                pa.table({"term": tokens, "row": words.row})
                .group_by(["term", "row"], False)
                .aggregate([])
            )
            counts = (
                weights.take(doc_terms["row"])
                .append_column("term", doc_terms["term"])
                .group_by(["term", "fold"], False)
            )
            counts = counts.aggregate([("texts", "sum"), ("toxic", "sum")])
            counts = counts.rename_columns({"texts_sum": "texts", "toxic_sum": "toxic"})
            yield from counts.add_column(
                0, "is_stem", pa.repeat(is_stem, len(counts))
            ).to_batches()


def _weight(toxic_count: Column, total_count: Column, toxic_share: float) -> Column:
    """Rescale the probability that a text containing the term is toxic, from 0 (the base rate) to 1.

    The probability is the lower bound of the Wilson score interval (z = 2), so rare terms get low weights.
    """
    half_width = 2 * F.sqrt(
        F.coalesce(
            F.try_divide(toxic_count * (total_count - toxic_count), total_count),
            F.lit(0.0),
        )
        + 1
    )
    weight = ((toxic_count + 2 - half_width) / (total_count + 4) - toxic_share) / (
        1 - toxic_share
    )
    return F.when(weight >= _MIN_TERM_WEIGHT, F.round(weight, 2)).otherwise(0.0)


def _extract_features(lexicon: Lexicon, text: Column, version: Column) -> Column:
    @F.arrow_udf("array<double>")
    def features_udf(texts: pa.Array, versions: pa.Array) -> pa.Array:
        chunks = [
            compute_dense_features(texts[block], lexicon, versions[block].to_numpy())
            for block in iter_block_slices(texts)
        ]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURE_NAMES)
        return pa.ListArray.from_arrays(offsets, np.concatenate(chunks).ravel())

    return features_udf(text, version)


def _with_margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn(
        "margin", vector_to_array(F.col("rawPrediction"))[1]
    )
