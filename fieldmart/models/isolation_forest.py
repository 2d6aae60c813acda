"""An isolation forest for pump readings (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

Anomalous readings take fewer random splits to isolate than normal ones. Each tree is grown on a
small random sample, as the method prescribes, and every reading is scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fieldmart.functions.exact import flag
from fieldmart.models.baseline import Baseline
from fieldmart.models.ensemble import Columns, TreeEnsemble, grow_trees
from fieldmart.models.sampling import explode_tree_ids, uniform_draw
from fieldmart.models.tree_kernels import (
    Tree,
    expected_path_length,
    grow_isolation_tree,
)
from fieldmart.operators.distributions import compute_quantiles, build_unit_weight_table
from fieldmart.runtime import materialize_table, ensure_parallelism
from fieldmart.sources.files import create_record, read_record
from fieldmart.sources.schemas import PUMP_MEASURES

# The score of a reading whose mean path length equals the expected path length.
_NEUTRAL_SCORE = 0.5

# Scores lie in (0, 1], so even a histogram this fine has fewer than 12,000 bins.
_SCORE_BINS_PER_LOG_UNIT = 2**14


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest with its imputation and scaling baseline and its anomaly threshold."""

    baseline: Baseline
    ensemble: TreeEnsemble
    sample_size: int
    threshold: float = _NEUTRAL_SCORE

    @classmethod
    def fit_and_score(
        cls,
        sensors: DataFrame,
        num_trees: int = 100,
        sample_size: int = 256,
        contamination: float = 0.1,
        seed: int = 42,
        columns: Sequence[str] = ("*",),
    ) -> tuple[IsolationForest, DataFrame]:
        """Fit a forest that flags at most a ``contamination`` fraction of ``sensors`` as anomalies.

        Computing the threshold requires scoring every reading, so the scored readings are also
        returned, with the given ``columns``, to avoid recomputation.
        """
        baseline = Baseline.fit_filled(sensors)
        num_readings = baseline.readings or sensors.count()
        sample_size = min(sample_size, num_readings)
        samples = _sample_tree_candidates(
            sensors, baseline, num_readings, num_trees, sample_size, seed
        )

        def grow_tree(tree_id: int, sample: Columns) -> Tree:
            indices = np.lexsort([sample["record_id"], sample["draw"]])[:sample_size]
            points = np.column_stack(
                [sample[measure][indices] for measure in PUMP_MEASURES]
            )
            return grow_isolation_tree(points, np.random.default_rng([seed, tree_id]))

        forest = cls(
            baseline,
            TreeEnsemble(grow_trees(samples, num_trees, grow_tree)),
            sample_size,
        )
        score = forest._score().alias("anomaly_score")
        scored_df = materialize_table(
            ensure_parallelism(sensors).select(*columns, score)
        )
        forest = replace(forest, threshold=_upper_quantile(scored_df, contamination))
        return forest, forest._flag(scored_df)

    def score(self, readings: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` in (0, 1] (higher is more anomalous) and 0/1 ``iso_anomaly``."""
        return self._flag(readings.withColumn("anomaly_score", self._score()))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.ensemble.save(f"{folder}/trees")
        record = {
            "baseline": self.baseline.to_record(),
            "sample_size": self.sample_size,
            "threshold": self.threshold,
        }
        create_record(spark, f"{folder}/model.json", record)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> IsolationForest:
        record = read_record(spark, f"{folder}/model.json")
        return cls(
            Baseline.from_record(record["baseline"]),
            TreeEnsemble.load(spark, f"{folder}/trees"),
            record["sample_size"],
            record["threshold"],
        )

    def _score(self) -> Column:
        if self.sample_size < 2:
            return lit(_NEUTRAL_SCORE)
        path_length = self.ensemble.leaf_value_sum(self.baseline.point()) / len(
            self.ensemble
        )
        return F.pow(2.0, -path_length / float(expected_path_length(self.sample_size)))

    def _flag(self, scored_df: DataFrame) -> DataFrame:
        return scored_df.withColumn(
            "iso_anomaly", flag(col("anomaly_score") > self.threshold)
        )


def _sample_tree_candidates(
    sensors: DataFrame,
    baseline: Baseline,
    num_readings: int,
    num_trees: int,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample candidates per tree. Each tree uses the ``sample_size`` rows with the lowest ``draw``.

    A single filter downsamples the table to a pool large enough for all trees. Each tree then
    oversamples from that pool by a wide margin, which avoids a full sort or shuffle.
    """
    num_candidates = 2 * sample_size + 64
    pool_size = max(min(num_readings, num_trees * num_candidates), 1)
    pool = sensors.filter(
        uniform_draw(seed, "record_id") < pool_size / max(num_readings, 1)
    )
    return (
        pool.select("record_id", *baseline.point())
        .withColumn("tree", explode_tree_ids(num_trees))
        .withColumn("draw", uniform_draw(seed, "record_id", "tree"))
        .filter(col("draw") < num_candidates / pool_size)
    )


def _upper_quantile(scored_df: DataFrame, tail_fraction: float) -> float:
    scores = build_unit_weight_table(scored_df, ["anomaly_score"])
    quantiles = compute_quantiles(
        scores, [1 - Fraction(str(tail_fraction))], _SCORE_BINS_PER_LOG_UNIT
    )
    return float(quantiles["anomaly_score"][0]) if quantiles else _NEUTRAL_SCORE
