"""Access to the input tables and to a folder of stored result tables.

Input tables live as ``<data_dir>/<name>.parquet``. Result tables are Parquet folders
under a store root; by default that root is taken from the session's shared
checkpoint folder (``spark.checkpoint.dir``), falling back to the SQL warehouse
folder, so every executor and every restart sees the same files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ticketlens.functions.cleaning import nan_to_null
from ticketlens.sources import schemas


class TableSource:
    """Reads the stored input tables of one data folder with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    @staticmethod
    def file_name(name: str) -> str:
        return f"{name}.parquet"

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{self.file_name(name)}"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = schemas.BY_NAME.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def games(self) -> DataFrame:
        return self.table("games")

    def listings(self) -> DataFrame:
        return self.table("listings")

    def responses(self) -> DataFrame:
        return self.table("responses")

    def articles(self) -> DataFrame:
        return self.table("articles")

    def teams(self) -> DataFrame:
        return self.table("teams")

    def genres(self) -> DataFrame:
        return self.table("genres")

    def tier_rules(self) -> DataFrame:
        return self.table("tier_rules")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs: the checkpoint folder, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, prefix: str = "ticketlens") -> str:
    """A fresh folder name for one job run under the shared root (created on first write)."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{prefix}/run-{stamp}-{uuid.uuid4().hex[:8]}"


class TableExistsError(RuntimeError):
    """Raised when a table is created under a name that is already taken."""


class TableStore:
    """Named Parquet tables under one root folder.

    ``create`` refuses an existing name, ``append`` adds files without rewriting
    existing ones, ``replace`` swaps schema and rows. Floating-point NaN is stored as NULL. Reads always come back from
    the stored files, which also cuts the lineage of the DataFrame that was written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_new_run(cls, spark: SparkSession, root: str | None = None) -> "TableStore":
        return cls(spark, root if root else new_run_root(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """The table has been written (its folder holds readable Parquet files)."""
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def create(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new table; an existing table of that name is an error and stays as it is."""
        if self.exists(name):
            raise TableExistsError(f"table {name!r} already exists under {self.root}")
        writer = nan_to_null(df).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.parquet(self.path(name))
        except AnalysisException as err:
            raise TableExistsError(f"table {name!r} already exists under {self.root}") from err
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Add rows as new files; creates the table on first use."""
        writer = nan_to_null(df).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Overwrite a table, schema included."""
        writer = nan_to_null(df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

