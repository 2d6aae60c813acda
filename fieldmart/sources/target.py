"""Layout of job output within a target folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from fieldmart.runtime import run_concurrently, new_scratch_path
from fieldmart.sources.warehouse import Warehouse


class Target:
    """The root folder for all job output, on any file system that Spark can write to.

    ``root`` defaults to a new folder inside ``spark.checkpoint.dir``. ``zones`` overrides the
    location of individual subfolders, such as ``raw``, ``processed`` and ``mart_copies``.
    Any job that accepts a target folder also accepts a ``Target``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | Target | None = None,
        zones: Mapping[str, str] | None = None,
    ) -> None:
        if isinstance(root, Target):
            root, zones = root.root, root.zones | dict(zones or {})
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")
        self.zones = {
            name: str(path).rstrip("/") for name, path in (zones or {}).items()
        }

    def path(self, dataset: str) -> str:
        zone, separator, subpath = dataset.partition("/")
        return self.zones.get(zone, f"{self.root}/{zone}") + separator + subpath

    @property
    def tables(self) -> Warehouse:
        """Operational tables that were loaded or merged here, and their rejected rows."""
        return Warehouse(self.spark, self.path("tables"))

    @property
    def marts(self) -> Warehouse:
        """Dashboard tables and the underlying flow model."""
        return Warehouse(self.spark, self.path("marts"))

    def replace(
        self, folder: str, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Overwrite ``<folder>/<name>`` with each table as plain Parquet, then read them back.

        Tables are written concurrently. If building a table's plan triggers Spark jobs, pass it
        as a callable so that those jobs also run concurrently.
        """

        def write_table(name: str) -> DataFrame:
            df = tables[name] if isinstance(tables[name], DataFrame) else tables[name]()
            path = self.path(f"{folder}/{name}")
            df.write.parquet(path, mode="overwrite")
            return self.spark.read.schema(df.schema).parquet(path)

        return dict(zip(tables, run_concurrently(self.spark, write_table, tables)))
