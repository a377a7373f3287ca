"""Build and store the archive-derived artifacts that other jobs use: forests, baselines and client sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqwatch import schemas
from reqwatch.operators.baselines import BASELINE_SCHEMA, compute_client_baselines
from reqwatch.operators.forest import NODE, require_broadcastable, train_forest
from reqwatch.operators.sketches import CLIENT_SUMMARY, build_client_sketches
from reqwatch.operators.windows import compute_minute_samples
from reqwatch.session import cached
from reqwatch.settings import DEFAULTS, Settings
from reqwatch.sources.tables import TableLayout, Table

CLIENT_SUMMARY_LAYOUT = TableLayout(CLIENT_SUMMARY, partition="dt")


class _VersionStore:
    """Versioned model storage. Saving a new version preserves earlier ones for jobs that still use them.

    Version 0 means no model has been saved, and has no rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._table = Table(
            spark,
            path,
            TableLayout(
                schemas.struct_of(schema, version=schemas.LONG), partition="version"
            ),
        )

    def latest_version(self) -> int:
        return max(map(int, self._table.partitions()), default=0)

    def load(self, version: int | None = None) -> DataFrame:
        """Load the given model version, defaulting to the latest."""
        return self._table.read(
            [str(self.latest_version() if version is None else version)]
        ).drop("version")

    def _save(self, df: DataFrame, version: int | None = None) -> DataFrame:
        self._table.recover()
        version = version or self.latest_version() + 1
        self._table.replace(df.withColumn("version", F.lit(version)), [str(version)])
        return self.load(version)


class ForestStore(_VersionStore):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, NODE)

    def train(
        self,
        windows: DataFrame,
        settings: Settings = DEFAULTS,
        version: int | None = None,
    ) -> DataFrame:
        """Train a forest on ``windows``, save it as ``version`` (default: the next version), and return its nodes.

        Raises without saving if the forest is too large for scoring jobs to broadcast.
        """
        with cached(train_forest(windows, settings)) as nodes:
            require_broadcastable(nodes.count())
            return self._save(nodes, version)


class BaselineStore(_VersionStore):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, BASELINE_SCHEMA)

    def learn(self, logs: DataFrame) -> DataFrame:
        """Compute client baselines from ``logs``, save them as the next version, and return the saved rows."""
        return self._save(compute_client_baselines(compute_minute_samples(logs)))


def store_client_summaries(logs: DataFrame, routes: DataFrame, path: str) -> DataFrame:
    """Write client sketches for the dates in ``logs``, preserving other partitions, and return the full table."""
    table = Table(logs.sparkSession, path, CLIENT_SUMMARY_LAYOUT)
    table.replace(build_client_sketches(logs, routes), partitions=[])
    return table.read()
