"""Gradient-boosted tree models for probability of default (PD) and loss given default (LGD)."""

import json
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    exp,
    expr,
    first,
    lit,
    struct,
    xxhash64,
)

from loanrisk.functions.numeric import clip
from loanrisk.models.binned_rows import Tree, margins_of
from loanrisk.models.encoding import CategoryCodes, FeatureEncoder
from loanrisk.models.features import LGD_INPUTS, PD_INPUTS
from loanrisk.models.samples import SEED
from loanrisk.models.tree_growth import LOG_LOSS, SQUARED_LOSS, Thinning, boost
from loanrisk.operators.heavy_keys import HEAVY_SHARE, frequent_values
from loanrisk.operators.partitioning import with_duplicate_index
from loanrisk.operators.quantiles import quantile_values
from loanrisk.operators.small_tables import materialize, compact_partitions
from loanrisk.sources import files
from loanrisk.workspace import checkpoint, scratch_folder

# Spark config keys for the number of trees and of training partitions. The fitted trees depend on
# the partition count, so its default is derived from the row count rather than the cluster size.
TREES_SETTING = "spark.loanrisk.model.trees"
PARTITIONS_SETTING = "spark.loanrisk.model.partitions"

ROWS_PER_PARTITION, MIN_PARTITIONS = 250_000, 8

DEFAULT_TREES = 200
LEARNING_RATE = 0.1
TREE_SETTINGS = {"maxDepth": 5, "minInstancesPerNode": 50, "maxBins": 255, "seed": SEED}

# Loans with a predicted PD at or above this threshold are classified as defaults.
DEFAULT_THRESHOLD = 0.5

# Recovery model: the per-tree subsampling rate, and the quantile at which residuals are clipped.
RECOVERY_SUBSAMPLE = 0.8
HUBER_QUANTILE = 0.9

# Duplicate rows go to tasks in chunks of up to 1/8 of a partition, or this many rows if larger.
_RUNS_PER_PARTITION, _MIN_RUN_LENGTH = 8, 100


class EmptyTrainingSetError(ValueError):
    """Raised when there are no loans to train a model on."""


@dataclass(frozen=True)
class BoostedModel(ABC):
    """A tree ensemble bundled with the category encoding and scaling of its features."""

    encoder: FeatureEncoder
    trees: GBTClassificationModel | GBTRegressionModel
    stored_at: str

    INPUTS: ClassVar[tuple[str, ...]]
    LABEL: ClassVar[str]
    TREES_TYPE: ClassVar[type]

    @classmethod
    def fit(cls, loans: DataFrame, trees: int | None = None) -> Self:
        """Train on all given loans. ``trees`` defaults to the session config, or 200 if unset."""
        if loans.isEmpty():
            raise EmptyTrainingSetError(f"There are no loans to learn {cls.LABEL} from")
        trees = trees or int(
            loans.sparkSession.conf.get(TREES_SETTING, str(DEFAULT_TREES))
        )
        encoder = FeatureEncoder.fit(loans, cls.INPUTS).rounded()
        scores = encoder.standardize(loans, col(cls.LABEL).alias("label"))
        params = {"maxIter": trees, "stepSize": LEARNING_RATE, **TREE_SETTINGS}
        artifact_dir = scratch_folder(loans.sparkSession)
        cls._boost(scores, params, f"{artifact_dir}/trees")
        return cls(encoder, cls.TREES_TYPE.load(f"{artifact_dir}/trees"), artifact_dir)

    def score(self, loans: DataFrame) -> DataFrame:
        """Add prediction columns to a batch or streaming DataFrame of loans.

        Predictions match MLlib's, but tree traversal is vectorized over batches of rows.
        """
        (thresholds, trees), scaling = self.on_bins, list(self.encoder.scaling.values())

        @arrow_udf("double")
        def predict_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return margins_of(trees, thresholds, scaling, batches)

        encoded = self.encoder.with_numbers(loans, "_inputs")
        predictions = encoded.select(
            *loans.columns, predict_margins("_inputs").alias("_margin")
        )
        return self._estimates(predictions, loans.columns)

    def save(self, path: str) -> None:
        """Save the model. Any previous model at ``path`` stays loadable until the save completes."""
        artifact_dir = f"parts-{uuid.uuid4().hex}"
        codes = self.encoder.codes.table
        compact_partitions(codes).write.parquet(f"{path}/{artifact_dir}/codes")
        self.trees.save(f"{path}/{artifact_dir}/trees")
        metadata = json.dumps(
            {"parts": artifact_dir, "scaling": self.encoder.scaling}, indent=2
        )
        files.write_text(codes.sparkSession, f"{path}/model.json", metadata)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a saved model exists at ``path``."""
        return files.exists(spark, f"{path}/model.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at ``path``. Raises FileNotFoundError if there is none."""
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        artifact_dir = f"{path}/{metadata['parts']}"
        codes = CategoryCodes(spark.read.parquet(f"{artifact_dir}/codes"))
        encoder = FeatureEncoder(codes, metadata["scaling"])
        return cls(encoder, cls.TREES_TYPE.load(f"{artifact_dir}/trees"), artifact_dir)

    def nodes(self) -> DataFrame:
        """Return the tree id and data of every node, in MLlib's storage format."""
        spark = self.encoder.codes.table.sparkSession
        return spark.read.parquet(f"{self.stored_at}/trees/data").select(
            "treeID", "nodeData"
        )

    @cached_property
    def on_bins(self) -> tuple[list[np.ndarray], list[Tree]]:
        """The sorted split thresholds per feature, and the trees with splits indexing into them."""
        nodes = {(tree_id, node.id): node for tree_id, node in self.nodes().collect()}
        threshold_sets = [set() for _ in self.encoder.inputs]
        for node in nodes.values():
            if node.leftChild >= 0:
                threshold_sets[node.split.featureIndex].update(
                    node.split.leftCategoriesOrThreshold
                )
        thresholds = [sorted(threshold_set) for threshold_set in threshold_sets]
        trees = []
        for tree_id, weight in enumerate(self.trees.treeWeights):
            splits = {}
            values = np.zeros(256)
            queue = [(1, nodes[tree_id, 0])]
            for heap_index, node in queue:
                values[heap_index] = weight * node.prediction
                if node.leftChild >= 0:
                    index, (threshold,) = (
                        node.split.featureIndex,
                        node.split.leftCategoriesOrThreshold,
                    )
                    splits[heap_index] = index, thresholds[index].index(threshold)
                    queue.append((2 * heap_index, nodes[tree_id, node.leftChild]))
                    queue.append((2 * heap_index + 1, nodes[tree_id, node.rightChild]))
            trees.append((splits, values[: heap_index + 1]))
        return list(map(np.array, thresholds)), trees

    @staticmethod
    @abstractmethod
    def _boost(scores: DataFrame, params: dict, path: str) -> None:
        """Fit trees on rows of ``id``, z-scores and ``label``, and save them to ``path``."""

    @staticmethod
    @abstractmethod
    def _estimates(predictions: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Convert ``_margin``, the summed tree output, into the model's prediction columns."""


class PdModel(BoostedModel):
    """Predicts ``is_default``; scoring adds ``predicted_pd`` and ``predicted_default``."""

    INPUTS = PD_INPUTS
    LABEL = "is_default"
    TREES_TYPE = GBTClassificationModel

    @staticmethod
    def _boost(scores: DataFrame, params: dict, path: str) -> None:
        # Every tree trains on all rows, so only split candidate sampling needs a fixed row order.
        examples = scores.select(
            struct(*_score_names(scores)).alias("features"), "label"
        )
        sampler = partial(_sample_deterministically, scores)
        boost(examples, LOG_LOSS, params | {"subsamplingRate": 1.0}, path, sampler)

    @staticmethod
    def _estimates(predictions: DataFrame, keep_cols: list[str]) -> DataFrame:
        repayment_prob = 1 / (1 + exp(2 * col("_margin")))
        scored = predictions.select(
            *keep_cols, (1 - repayment_prob).alias("predicted_pd")
        )
        is_predicted_default = col("predicted_pd") >= DEFAULT_THRESHOLD
        return scored.withColumn("predicted_default", is_predicted_default.cast("int"))


class LgdModel(BoostedModel):
    """Predicts ``recovery_rate``; scoring adds ``predicted_recovery`` and ``predicted_lgd``."""

    INPUTS = LGD_INPUTS
    LABEL = "recovery_rate"
    TREES_TYPE = GBTRegressionModel

    @staticmethod
    def _boost(scores: DataFrame, params: dict, path: str) -> None:
        features = array_to_vector(array(*_score_names(scores))).alias("features")
        examples = checkpoint(
            _repartition_deterministically(scores.select("id", features, "label")).drop(
                "id"
            )
        )
        boost_params = params | {"subsamplingRate": RECOVERY_SUBSAMPLE}
        boost(_clip_outlier_labels(examples), SQUARED_LOSS, boost_params, path)

    @staticmethod
    def _estimates(predictions: DataFrame, keep_cols: list[str]) -> DataFrame:
        scored = predictions.select(
            *keep_cols, clip(col("_margin")).alias("predicted_recovery")
        )
        return scored.withColumn("predicted_lgd", 1 - col("predicted_recovery"))


def _score_names(scores: DataFrame) -> list[str]:
    return [name for name in scores.columns if name not in ("id", "label")]


def _sample_deterministically(scores: DataFrame, thinned: Thinning) -> DataFrame:
    """Return the ``features`` that ``thinned`` would sample from deterministically ordered vectors.

    Only ids and sort keys are shuffled. The few sampled rows are then looked up by those keys.
    """
    names = _score_names(scores)
    # A dense vector hashes the same as this type byte followed by its values.
    hash_input = scores.select(
        "id", lit(1).cast("byte").alias("_dense"), *names, "label"
    )
    keyed, num_partitions = _with_sort_key(hash_input)
    partitioned_keys = keyed.select("id", "_draw").repartition(num_partitions, "_draw")
    sampled = materialize(thinned(partitioned_keys.sortWithinPartitions("_draw")))
    matched = keyed.join(
        broadcast(sampled), keyed["id"].eqNullSafe(sampled["id"]), "left_semi"
    )
    deduped = matched.groupBy("_draw").agg(*(first(name).alias(name) for name in names))
    return deduped.join(broadcast(sampled), "_draw").select(
        struct(*names).alias("features")
    )


def _repartition_deterministically(df: DataFrame) -> DataFrame:
    """Repartition rows evenly and sort them by content hash, in a single shuffle.

    Sampling is done per partition, so the same rows then produce the same trees regardless of
    input file layout, provided the partition count is unchanged. Duplicate rows stay together,
    except those of a hot id, which are spread across partitions in chunks.
    """
    keyed, partitions = _with_sort_key(df)
    return (
        keyed.repartition(partitions, "_draw")
        .sortWithinPartitions("_draw")
        .select(df.columns)
    )


def _with_sort_key(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` with the deterministic sort key ``_draw``, and the target partition count."""
    row_count = df.count()
    default_partitions = max(math.ceil(row_count / ROWS_PER_PARTITION), MIN_PARTITIONS)
    num_partitions = int(
        df.sparkSession.conf.get(PARTITIONS_SETTING, str(default_partitions))
    )
    fraction = max(1 / (_RUNS_PER_PARTITION * num_partitions), HEAVY_SHARE)
    chunk_size = max(math.ceil(fraction * row_count), _MIN_RUN_LENGTH)
    counts = (
        df.filter(col("id").isin(frequent_values(df, "id", fraction)))
        .groupBy("id")
        .count()
    )
    is_hot = col("id").isin(
        [id for id, count in counts.collect() if count > chunk_size]
    )
    salt = expr(f"(copy_no - 1) div {chunk_size}")
    salted_rows = with_duplicate_index(df.filter(is_hot)).select(*df.columns, salt)
    other_rows = df.filter(~is_hot.eqNullSafe(True)).withColumn(
        "_run", lit(0).cast("long")
    )
    return (
        other_rows.union(salted_rows).withColumn("_draw", xxhash64("*")),
        num_partitions,
    )


def _clip_outlier_labels(examples: DataFrame) -> DataFrame:
    """Clip labels so that squared loss approximates Huber loss, which MLlib's trees do not support.

    Each label is clipped to within a threshold of an initial prediction. At that prediction, the
    squared loss gradient on the clipped label equals the Huber loss gradient on the original.
    """
    bounded = examples.withColumn("label", clip(col("label")))
    predictions = (
        DecisionTreeRegressor(**TREE_SETTINGS).fit(bounded).transform(examples)
    )
    residual = col("label") - col("prediction")
    abs_residuals = predictions.select(F.abs(residual).alias("size"))
    (huber_delta,) = quantile_values(abs_residuals, "size", [HUBER_QUANTILE])
    clipped_label = col("prediction") + clip(residual, -huber_delta, huber_delta)
    return predictions.select("features", clipped_label.alias("label"))
