"""An isolation forest (Liu, Ting and Zhou, ICDM 2008) over the five window metrics.

Spark samples the data for each tree and trains the trees in parallel. The model is a table of nodes whose
size is bounded by the settings alone, and it is broadcast to the executors for scoring.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions import rules
from reqwatch.functions.numbers import or_zero, unit_hash
from reqwatch.operators.detection import filter_normal_windows
from reqwatch.operators.ranks import value_at_rank
from reqwatch.operators.windows import features
from reqwatch.schemas import FEATURES
from reqwatch.session import register_module_by_value
from reqwatch.settings import DEFAULTS, ForestSettings, Settings
from reqwatch.sources.scratch import materialize

register_module_by_value(__name__)

NODE = schemas.struct_of(
    tree_id=schemas.INT,
    node_id=schemas.INT,
    node_depth=schemas.INT,
    feature=schemas.STRING,
    threshold=schemas.DOUBLE,
    left_id=schemas.INT,
    right_id=schemas.INT,
    sample_count=schemas.INT,
)

# Maximum model size to broadcast: 65 to 90 MB once indexed, and five times the maximum with default settings.
MAX_NODES = 256_000

# Fallback score for all windows when there was too little normal traffic to train on.
UNINFORMED_SCORE = 0.5

_EULER = 0.5772156649
_WORD_BITS = 64

# Sized so that an index and the bitmasks of the points being scored fit in a core's CPU cache.
_WORDS_PER_INDEX = 64
_POINTS_PER_CHUNK = 512


def train_forest(windows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Train a forest on the windows that match no rule and return its ``NODE`` rows.

    Training is deterministic: randomness depends on the seed and row keys, not on row order or partitioning.
    """
    seed = settings.forest.seed
    sample_size = settings.forest.sample_size
    max_depth = settings.forest.max_depth

    def train_tree(candidates: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(candidates["tree_id"].iloc[0])
        sample = candidates.nsmallest(sample_size, "draw")[FEATURES].to_numpy(float)
        return _build_tree(
            tree_id, sample, max_depth, np.random.default_rng([seed, tree_id])
        )

    candidates = _sample_candidates(
        filter_normal_windows(windows, settings.rules), settings.forest
    )
    parallelism = windows.sparkSession.sparkContext.defaultParallelism
    by_tree = candidates.repartition(
        min(parallelism, settings.forest.trees), "tree_id"
    ).groupBy("tree_id")
    return by_tree.applyInPandas(train_tree, NODE)


def _sample_candidates(training: DataFrame, settings: ForestSettings) -> DataFrame:
    """Select a few hundred candidate rows per tree. Those with the lowest ``draw`` become its training sample.

    Two hash filters avoid shuffling rows or evaluating every row for every tree: the first downsamples to a pool
    of fixed expected size, and the second assigns pool rows to trees. Oversampling keeps the probability of an
    undersized sample below one in 10^50.
    """
    rows_per_tree = 2 * settings.sample_size + 128
    pool_size = rows_per_tree * settings.trees
    row_count = training.select(F.count("*")).scalar()
    return (
        training.withColumn(
            "row_draw", unit_hash(F.lit(settings.seed), *schemas.WINDOW_KEY)
        )
        .where(F.col("row_draw") * row_count < pool_size)
        .withColumn(
            "tree_id", F.explode(F.sequence(F.lit(0), F.lit(settings.trees - 1)))
        )
        .select("tree_id", unit_hash("tree_id", "row_draw").alias("draw"), *features())
        .where(F.col("draw") * F.least(row_count, F.lit(pool_size)) < rows_per_tree)
    )


def _build_tree(
    tree_id: int, sample: np.ndarray, max_depth: int, random: np.random.Generator
) -> pd.DataFrame:
    """Build one isolation tree. Node IDs are assigned breadth-first and match their position in ``queue``."""
    nodes, queue = [], [(sample, 0)]
    for node_id, (points, depth) in enumerate(queue):
        mins = points.min(axis=0)
        maxs = points.max(axis=0)
        splittable_axes = np.flatnonzero(mins < maxs)
        split = (None, None, None, None)
        if depth < max_depth and len(splittable_axes):
            axis = splittable_axes[random.integers(len(splittable_axes))]
            threshold = min(
                random.uniform(mins[axis], maxs[axis]),
                np.nextafter(maxs[axis], -np.inf),
            )
            split = (FEATURES[axis], threshold, len(queue), len(queue) + 1)
            left_mask = points[:, axis] <= threshold
            queue += [(points[left_mask], depth + 1), (points[~left_mask], depth + 1)]
        nodes.append((tree_id, node_id, depth, *split, len(points)))
    return pd.DataFrame(nodes, columns=NODE.names, dtype=object)


def average_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``size`` points."""
    n = np.maximum(size, 2).astype(float)
    return np.where(
        size > 2, 2 * (np.log(n - 1) + _EULER) - 2 * (n - 1) / n, size - 1.0
    )


def _extract_leaves(nodes: pd.DataFrame) -> pd.DataFrame:
    """Return the leaves with their ``path_length`` and feature bounds ``(<feature>_low, <feature>_high]``."""
    nodes = nodes.sort_values(["tree_id", "node_id"], ignore_index=True)
    low, high = (
        np.full((len(nodes), len(FEATURES)), bound) for bound in (-np.inf, np.inf)
    )
    for _, level in nodes.dropna(subset="feature").groupby("node_depth"):
        root_idx = level.index - level["node_id"]
        axis = pd.Index(FEATURES).get_indexer(level["feature"])
        for child_col, bounds in (("left_id", high), ("right_id", low)):
            child_idx = (root_idx + level[child_col]).to_numpy(int)
            low[child_idx], high[child_idx] = low[level.index], high[level.index]
            bounds[child_idx, axis] = level["threshold"]
    nodes["path_length"] = nodes["node_depth"] + average_path_length(
        nodes["sample_count"].to_numpy()
    )
    for axis, name in enumerate(FEATURES):
        nodes[f"{name}_low"], nodes[f"{name}_high"] = low[:, axis], high[:, axis]
    return nodes[nodes["feature"].isna()]


@dataclass(frozen=True)
class _LeafIndex:
    """Bitmask index for leaf lookup without tree traversal, based on QuickScorer (Lucchese et al., SIGIR 2015).

    Each leaf is one bit of a 64-bit word, and each word belongs to a single tree. For each feature and interval
    between its ``cuts``, ``masks`` marks the leaves whose bounds contain that interval. A bitwise AND across
    all five features leaves one set bit per tree, which identifies the point's leaf.
    """

    cuts: list[np.ndarray]
    masks: list[np.ndarray]
    path_lengths: np.ndarray

    @classmethod
    def of(cls, leaves: pd.DataFrame) -> _LeafIndex:
        word = leaves["word"].to_numpy() % _WORDS_PER_INDEX
        bit = leaves["bit"].to_numpy()
        all_cuts, masks = [], []
        for name in FEATURES:
            bounds = leaves[[f"{name}_low", f"{name}_high"]].to_numpy()
            cuts = np.unique(bounds)
            bit_flips = np.zeros((len(cuts) + 1, word.max() + 1), np.uint64)
            for bound in bounds.T:
                np.bitwise_xor.at(
                    bit_flips,
                    (cuts.searchsorted(bound, "right"), word),
                    1 << bit.astype(np.uint64),
                )
            all_cuts.append(cuts)
            masks.append(np.bitwise_xor.accumulate(bit_flips))
        # The last slot for each word stays 0, as a sentinel for "no matching leaf in this word".
        path_lengths = np.zeros((word.max() + 1, _WORD_BITS + 1))
        path_lengths[word, bit] = leaves["path_length"]
        return cls(all_cuts, masks, path_lengths)

    def total_path_length(self, columns: np.ndarray) -> np.ndarray:
        leaf_masks = (
            mask.take(cuts.searchsorted(values), axis=0)
            for cuts, mask, values in zip(self.cuts, self.masks, columns)
        )
        bit = np.bitwise_count(reduce(operator.iand, leaf_masks) - 1)
        word_offsets = np.arange(len(self.path_lengths)) * (_WORD_BITS + 1)
        return self.path_lengths.take(word_offsets + bit).sum(axis=1)


def _build_leaf_indexes(nodes: pd.DataFrame) -> list[_LeafIndex]:
    leaves = _extract_leaves(nodes)
    bit = leaves.groupby("tree_id").cumcount() % _WORD_BITS
    leaves = leaves.assign(bit=bit, word=(bit == 0).cumsum() - 1)
    return [
        _LeafIndex.of(group)
        for _, group in leaves.groupby(leaves["word"] // _WORDS_PER_INDEX)
    ]


def require_broadcastable(node_count: int) -> None:
    if node_count > MAX_NODES:
        raise ValueError(
            f"a forest of more than {MAX_NODES} nodes is too large to broadcast"
        )


def build_forest_score(nodes: DataFrame) -> Column:
    """Build a column that scores window metrics with the forest ``nodes``, from near 0 (normal) to 1 (anomalous)."""
    model = nodes.select(*NODE.names).limit(MAX_NODES + 1).toArrow().to_pandas()
    require_broadcastable(len(model))
    if model.empty or model["sample_count"].max() < 2:
        return F.lit(UNINFORMED_SCORE)
    expected_total = average_path_length(
        model.loc[model["node_id"] == 0, "sample_count"].to_numpy()
    ).sum()
    broadcast_indexes = nodes.sparkSession.sparkContext.broadcast(
        [vars(index) for index in _build_leaf_indexes(model)]
    )

    def score(*metrics: pa.Array) -> pa.Array:
        columns = np.array([metric.to_numpy() for metric in metrics], float)
        chunks = np.array_split(
            columns, 1 + columns.shape[1] // _POINTS_PER_CHUNK, axis=1
        )
        indexes = (_LeafIndex(**fields) for fields in broadcast_indexes.value)
        total = sum(
            np.concatenate([index.total_path_length(chunk) for chunk in chunks])
            for index in indexes
        )
        return pa.array(np.exp2(-total / expected_total))

    return F.arrow_udf(score, schemas.DOUBLE)(*features())


def with_scores(
    windows: DataFrame, score: Column, settings: ForestSettings = DEFAULTS.forest
) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly`` and, for consumers that expect a 0.5 offset, ``legacy_score``."""
    return windows.withColumn("anomaly_score", score).withColumns(
        {
            "legacy_score": F.least(
                F.lit(1.0), F.round(F.col("anomaly_score") + 0.5, 4)
            ),
            "is_anomaly": F.col("anomaly_score") > settings.score_limit,
        }
    )


def with_verdicts(
    windows: DataFrame, score: Column, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify windows using both rules and model scores. The model only adds findings, at the lowest severity."""
    rule_type = F.col("rule_type")
    is_model_anomaly = (rule_type == rules.NO_ATTACK) & (
        F.col("anomaly_score") > settings.forest.score_limit
    )
    scored = windows.withColumns(
        {"rule_type": rules.attack_type(settings.rules), "anomaly_score": score}
    )
    return scored.select(
        *windows.columns,
        rule_type,
        F.when(is_model_anomaly, rules.MODEL_ANOMALY)
        .otherwise(rule_type)
        .alias("attack_type"),
        rules.severity(settings.rules).alias("severity"),
        "anomaly_score",
    )


def compute_rule_agreement(
    windows: DataFrame, score: Column, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count, per attack type, the windows scoring above the fixed threshold and above the contamination cutoff.

    The cutoff is the exact ``1 - contamination`` quantile of the scores of normal windows.
    """
    scored = windows.select(
        rules.attack_type(settings.rules).alias("attack_type"), score.alias("score")
    )
    counts = materialize(
        scored.groupBy("attack_type", "score").agg(F.count("*").alias("windows")),
        "scores",
    )
    cutoff = F.lit(
        _compute_contamination_cutoff(counts, settings.forest.contamination)
    ).cast("double")

    def count_windows_above(threshold: Column | float) -> Column:
        return or_zero(F.sum(F.when(F.col("score") > threshold, F.col("windows"))))

    return counts.groupBy("attack_type").agg(
        F.sum("windows").alias("window_count"),
        (F.sum(F.col("score") * F.col("windows")) / F.sum("windows")).alias(
            "mean_score"
        ),
        count_windows_above(settings.forest.score_limit).alias("above_limit"),
        cutoff.alias("contamination_cutoff"),
        count_windows_above(cutoff).alias("above_cutoff"),
    )


def _compute_contamination_cutoff(
    counts: DataFrame, contamination: float
) -> float | None:
    normal_counts = counts.where(F.col("attack_type") == rules.NO_ATTACK)
    window_count, min_score, max_score = normal_counts.agg(
        F.sum("windows"), F.min("score"), F.max("score")
    ).first()
    if not window_count:
        return None
    rank = math.ceil((1 - Fraction(str(contamination))) * window_count)
    return value_at_rank(normal_counts, "score", "windows", rank, min_score, max_score)
