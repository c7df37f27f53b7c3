"""Storage layout of the warehouse: one folder per layer and table under a root.

Write modes follow what each kind of table needs:

* Models, quarantine copies, reports and histories belong to the **table set** of
  their layer (see ``kedai.plans.table_sets``). Every write has a folder of its own,
  and a commit switches readers to it, for all tables of a layer at once. So
  nobody sees a half-written table, and nothing is overwritten while it is read.
* Quarantine ledgers are **append-only** and partitioned by scan batch id.
  Appending a batch overwrites that batch's own folder, so a retried or
  restarted task rewrites its own batch instead of duplicating it, and scans
  can run at the same time.

The root should be a shared file system on a cluster (HDFS, object store).
``default_root`` takes ``spark.kedai.lake.root`` when set, else a folder under
the session's warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.plans.table_sets import COMPRESSION, TableSet


def default_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.kedai.lake.root", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local") and checkpoint_root(spark) is None:
        raise ValueError("this cluster session names no shared folder: set spark.kedai.lake.root to one")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return f"{warehouse.rstrip('/')}/kedai-lake"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if the session names one."""
    return spark.conf.get("spark.checkpoint.dir", None) or None


class Lake:
    """Tables of all layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._layers: dict[str, TableSet] = {}

    @classmethod
    def default(cls, spark: SparkSession, name: str | None = None) -> "Lake":
        root = default_root(spark)
        return cls(spark, f"{root}/{name}" if name else root)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def tables(self, layer: str) -> TableSet:
        """The tables of a layer, which are committed together."""
        return self._layers.setdefault(layer, TableSet(self.spark, f"{self.root}/{layer}"))

    def exists(self, layer: str, name: str) -> bool:
        return name in self.tables(layer).last().tables

    def read(self, layer: str, name: str) -> DataFrame:
        return self.tables(layer).read(name)

    def replace(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write ``df`` as the table's whole content and return a reader of it."""
        return self.tables(layer).replace_all({name: df})[0][name]

    def stage(self, df: DataFrame, name: str) -> tuple[DataFrame, int]:
        """Write an intermediate result to cut its lineage; returns a reader and its row count.

        The result goes to the cluster's checkpoint folder when the session
        names one (``spark.checkpoint.dir``), else to a ``scratch`` area of
        the lake; either way a shared folder, so a lost executor costs a
        re-read, not a recomputation of the whole lineage.
        """
        shared = checkpoint_root(self.spark)
        base = f"{shared.rstrip('/')}/kedai-stage" if shared else f"{self.root}/scratch"
        path = f"{base}/{name}-{uuid.uuid4().hex}"
        observation = Observation(f"stage_{name}")
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
            .parquet(path, compression=COMPRESSION)
        return self.spark.read.parquet(path), int(observation.get["rows"])

    # append-only ledgers -------------------------------------------------------
    def _ledger_batch(self, name: str, batch_id: str) -> str:
        return f"{self.path('quarantine', name)}/scan_batch_id={batch_id}"

    def append_ledger(self, rows: DataFrame, name: str, batch_id: str) -> None:
        """Append one scan batch's rows; rerunning the same batch replaces, never duplicates.

        Every batch is written to a folder of its own, so scans that write one
        ledger at the same time don't touch each other's working files.
        """
        rows.drop("scan_batch_id").write.mode("overwrite").parquet(self._ledger_batch(name, batch_id))

    def read_ledger(self, name: str, schema: T.StructType, batch_id: str | None = None) -> DataFrame:
        """The whole ledger, or the rows of one scan batch."""
        root = self.path("quarantine", name)
        df = self.spark.read.schema(schema).option("basePath", root) \
            .parquet(root if batch_id is None else self._ledger_batch(name, batch_id))
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
