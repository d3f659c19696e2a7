"""Random forest regression of daily sales on rainfall, with distributed training and scoring in MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    sort_array,
    transform,
    when,
    xxhash64,
)

from chubasco.files import HadoopDirectory
from chubasco.functions.statistics import clamp
from chubasco.plans.daily_sales import MODEL_KEY
from chubasco.runtime import (
    materialize_observed,
    new_scratch_path,
    create_small_dataframe,
    repartition_if_small,
)

# Feature columns (all numeric, in vector order) and the label column.
FEATURES = (
    "tienda_id",
    "region_id",
    "tamano_id",
    "tipo_compra_id",
    "precip_promedio",
    "precip_max",
    "dia_semana",
    "mes",
)
LABEL = "num_ventas"

NUM_TREES = 100
SEED = 42
TEST_PERCENT = 20

# Holdout error barely improves beyond this depth, while training cost doubles every two levels.
MAX_DEPTH = 7

# A high bin count lets a tree separate a very large store from stores with adjacent ids.
MAX_BINS = 256

# Each partition computes and shuffles its own split statistics, so prefer a few large partitions.
_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 1_000_000
_STATISTICS_MB_PER_TASK = 64

# A smaller statistics buffer is faster to update per row. At this row count, the speedup outweighs the extra passes.
_SMALL_STATISTICS_MB = 16
_ROWS_FOR_SMALL_STATISTICS = 1_000_000

_LABELS = "_labels"


def feature_array() -> Column:
    """Return the feature columns as an array of doubles, without scaling or encoding."""
    return array(*FEATURES).cast("array<double>")


def with_train_test_split(training: DataFrame) -> DataFrame:
    """Materialize `training` and add a `split` column: `test` for a random 20% of rows and `train` for the rest.

    The split hashes each row's key, so it is independent of row order, file layout and task retries. The row with the
    highest hash is always assigned to `train`, so even the smallest table has a non-empty training set.
    """
    row_hash = xxhash64(lit(SEED), *MODEL_KEY)
    materialized, metrics = materialize_observed(training, greatest=F.max(row_hash))
    is_test = (pmod(row_hash, lit(100)) < TEST_PERCENT) & (
        row_hash != lit(metrics["greatest"])
    )
    return materialized.withColumn("split", when(is_test, "test").otherwise("train"))


def _estimate_statistics_mb(rows: int, depth: int) -> int:
    """Return the per-pass memory budget for split statistics. This affects the number of passes, never the splits.

    Deep trees always get the larger budget, since their node count already requires dozens of passes.
    """
    return (
        _SMALL_STATISTICS_MB
        if rows >= _ROWS_FOR_SMALL_STATISTICS and depth <= MAX_DEPTH
        else _STATISTICS_MB_PER_TASK
    )


def _truncate_trees(nodes: DataFrame, depth: int) -> DataFrame:
    """Prune a saved forest's node table to `depth` and renumber each tree's nodes from zero."""
    child_ids = "flatten(transform(ids, id -> array(nodes[id].leftChild, nodes[id].rightChild)))"
    retained_ids = f"aggregate(array_repeat(0, {depth}), array(0), (ids, _) -> array_union(ids, array_remove({child_ids}, -1)))"
    trees = nodes.groupBy("treeID").agg(
        sort_array(collect_list("nodeData")).alias("nodes")
    )

    def renumber_node(node_id: Column) -> Column:
        node = original = get("nodes", node_id)
        for id_field in ("id", "leftChild", "rightChild"):
            # A pruned child's id becomes -1, which makes its parent a leaf.
            node = node.withField(
                id_field, array_position("kept", original[id_field]).cast("int") - 1
            )
        return node

    trees = trees.withColumn("kept", sort_array(expr(retained_ids)))
    return trees.select(
        "treeID", explode(transform("kept", renumber_node)).alias("nodeData")
    )


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. If fitted on empty input, it has no trees and predicts null.

    Predictions are clamped to the `label_range` of the training data. This only matters for very small training sets,
    where a tree's bootstrap sample may be empty, causing that tree to predict zero.
    """

    spark: SparkSession
    trees: RandomForestRegressionModel | None
    label_range: Sequence[int] = ()

    @classmethod
    def fit(
        cls, training: DataFrame, depth: int = MAX_DEPTH, max_bins: int = MAX_BINS
    ) -> Forest:
        """Fit on all rows of `training`, which should be materialized because it is read twice.

        Training is deterministic: the same rows produce the same forest on any cluster.
        """
        spark = training.sparkSession
        row_count, *label_range = training.agg(
            count("*"), F.min(LABEL), F.max(LABEL)
        ).first()
        if not row_count:
            return cls(spark, None)
        num_partitions = max(
            _MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION)
        )
        # Bootstrap weights depend on row order, so a lost partition must be recomputed in the same order.
        sorted_df = training.repartition(
            num_partitions, *MODEL_KEY
        ).sortWithinPartitions(*MODEL_KEY)
        regressor = RandomForestRegressor(
            labelCol=LABEL,
            numTrees=NUM_TREES,
            maxDepth=depth,
            maxBins=max_bins,
            featureSubsetStrategy="all",
            maxMemoryInMB=_estimate_statistics_mb(row_count, depth),
            seed=SEED,
        )
        examples = sorted_df.select(
            array_to_vector(feature_array()).alias("features"), LABEL
        )
        return cls(spark, regressor.fit(examples), label_range)

    @classmethod
    def fit_depths(
        cls, training: DataFrame, depths: Sequence[int]
    ) -> dict[int, Forest]:
        """Return one forest per depth by fitting only the deepest and truncating it.

        Splits do not depend on deeper levels, so a truncated forest predicts the same as one from `fit` at that depth.
        """
        spark = training.sparkSession
        deepest = cls.fit(training, max(depths))
        forests = dict.fromkeys(depths, deepest)
        if deepest.trees is None or len(forests) == 1:
            return forests
        scratch = HadoopDirectory(spark, new_scratch_path(spark, "forests"))
        deepest_path = f"{scratch.path}/whole"
        try:
            deepest.save(deepest_path)
            for depth in forests.keys() - {max(depths)}:
                pruned_path = f"{scratch.path}/{depth}"
                spark.read.text(f"{deepest_path}/metadata").write.text(
                    f"{pruned_path}/metadata"
                )
                spark.read.parquet(f"{deepest_path}/treesMetadata").write.parquet(
                    f"{pruned_path}/treesMetadata"
                )
                _truncate_trees(
                    spark.read.parquet(f"{deepest_path}/data"), depth
                ).write.parquet(f"{pruned_path}/data")
                forests[depth] = replace(
                    deepest,
                    trees=RandomForestRegressionModel.read()
                    .session(spark)
                    .load(pruned_path),
                )
        finally:
            scratch.remove()
        return forests

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a saved forest from `path`."""
        trees = RandomForestRegressionModel.read().session(spark).load(path)
        return cls(spark, trees, **HadoopDirectory(spark, path).read_marker(_LABELS))

    def save(self, path: str) -> None:
        """Save the forest to `path`, which must not already exist."""
        if self.trees is None:
            raise ValueError("A forest without trees cannot be saved.")
        self.trees.write().session(self.spark).save(path)
        HadoopDirectory(self.spark, path).write_marker(
            _LABELS, {"label_range": self.label_range}
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a `prediction` column to `rows`, which must contain the feature columns."""
        if self.trees is None:
            return rows.withColumn("prediction", lit(None).cast("double"))
        features_df = repartition_if_small(rows, *FEATURES).withColumn(
            "features", array_to_vector(feature_array())
        )
        clamped = clamp(col("prediction"), *map(lit, self.label_range))
        return (
            self.trees.transform(features_df)
            .withColumn("prediction", clamped)
            .drop("features")
        )

    def importance(self) -> DataFrame:
        """Return impurity-based feature importances in descending order, with each feature's rank in `position`."""
        importances = (
            self.trees.featureImportances.toArray().tolist()
            if self.trees
            else [0.0] * len(FEATURES)
        )
        ranked = sorted(
            range(len(FEATURES)), key=lambda index: (-importances[index], index)
        )
        rows = [
            (FEATURES[index], index + 1, importances[index], rank)
            for rank, index in enumerate(ranked, start=1)
        ]
        return create_small_dataframe(
            self.spark,
            rows,
            "feature string, feature_index int, importance double, position int",
        )

    def shapes(self) -> DataFrame:
        """Return the depth and node count of each tree."""
        trees = self.trees.trees if self.trees else []
        rows = [
            (tree_number, tree.depth, tree.numNodes)
            for tree_number, tree in enumerate(trees, start=1)
        ]
        return create_small_dataframe(
            self.spark, rows, "tree int, depth int, nodes int"
        )


def fit_on_split(
    training: DataFrame, depth: int = MAX_DEPTH
) -> tuple[Forest, DataFrame]:
    """Fit a forest on the train split and return it with the materialized training table, including `split`."""
    split_df = with_train_test_split(training)
    return Forest.fit(split_df.filter("split = 'train'"), depth), split_df


def fit_and_score(
    training: DataFrame, depth: int = MAX_DEPTH
) -> tuple[Forest, DataFrame]:
    """Run `fit_on_split` and add a `prediction` to both the train and test rows."""
    model, split_df = fit_on_split(training, depth)
    return model, model.score(split_df)


def to_predictions_table(scored: DataFrame) -> DataFrame:
    """Project scored rows to the Gold predictions schema. The channel is dropped, so (store, day) is not unique."""
    return scored.selectExpr(
        "tienda_id",
        "fecha_dia",
        "precip_promedio",
        "precip_max",
        "dia_semana",
        "mes",
        f"{LABEL} AS ventas_reales",
        "prediction AS ventas_predichas",
    )
