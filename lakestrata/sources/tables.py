"""Published tables: plain Parquet folders under one root, and the histories kept beside them.

    <layer>/<table>/copy=a, copy=b    the newest complete copy is the table
    meta/<history>/                   logs and histories, only ever appended to
    work/<name>/                      rows that a job keeps for its later steps, or for its repetition

A full refresh writes the older copy anew, so readers keep the other one until Spark has marked
the new one complete. At most two copies of a table are stored. A query that still reads when
its table is refreshed for the second time fails and has to be repeated.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestrata.functions.keys import with_short_keys
from lakestrata.session import checkpoint_root, new_run_id
from lakestrata.sources.folder import PACKED

PUBLISH_LOG = "publish_log"
COPIES = ("copy=a", "copy=b")
# Folder level of tables kept by period, such as the landing day or the month of an event.
PERIOD = "stored_period"
# Text keys of records, the longest part of their rows that doesn't compress.
HASH = "record_hash"
# Order of rows within a period. Readings of one place and time share their payload, so they take less room side by side.
NEIGHBOURS = ("source", "dataset", "location_name", "observed_at", "metric_name")


class MissingTable(LookupError):
    """Raised when a table has not been published under the root."""


class Lakehouse:
    """The tables of the layers kept under one shared root folder; one process writes at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = new_run_id()
        self._made: set[str] = set()
        checkpoint_root(spark)

    def new_run(self) -> str:
        self.run_id = new_run_id()
        return self.run_id

    def _list(self, path: str) -> dict[str, int]:
        """Names in a folder with their times of change; empty if it isn't there."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = files.listStatus(folder) if files.exists(folder) else []
        return {status.getPath().getName(): status.getModificationTime() for status in found}

    def _copies(self, layer: str, table: str) -> list[str]:
        """The folders of complete copies, the newest last."""
        folders = [f"{self.root}/{layer}/{table}/{copy}" for copy in COPIES]
        written = [(self._list(folder).get("_SUCCESS"), folder) for folder in folders]
        return [folder for time, folder in sorted((time, folder) for time, folder in written if time is not None)]

    def _folder(self, layer: str, table: str) -> str:
        copies = self._copies(layer, table)
        if not copies:
            raise MissingTable(f"{layer}.{table} has not been published under {self.root}")
        return copies[-1]

    # Writing ---------------------------------------------------------------------------------

    def publish_table(self, df: DataFrame, layer: str, table: str, period: Column | None = None,
                      together: bool = False) -> None:
        """Replace the table with the rows of `df`, and log the write.

        With `period`, a column expression, rows are stored by its values, so that
        `replace_periods` can renew some of them. Say `together` if `df` is read from a table
        stored by the same periods: its rows are then written without a shuffle.
        """
        current = self._copies(layer, table)[-1:]
        folder = next(path for copy in COPIES if [path := f"{self.root}/{layer}/{table}/{copy}"] != current)
        if period is None:
            df.write.options(**PACKED).mode("overwrite").parquet(folder)
        else:
            self._by_period(df, period, together).write.options(**PACKED).partitionBy(PERIOD).mode("overwrite").parquet(folder)
            if not any(name.startswith(PERIOD) for name in self._list(folder)):
                df.limit(0).write.parquet(f"{folder}/{PERIOD}=none")
        self.log_publish(layer, table)

    def replace_periods(self, df: DataFrame, layer: str, table: str, period: Column, periods: Collection[str],
                        together: bool = False) -> None:
        """Replace the given periods of a table kept by period, in place; one without rows in `df` is emptied.

        `df` holds rows of these periods only and must not read the table itself. A replacement
        that stops part-way can be repeated. `together` is as in `publish_table`.
        """
        folder = self._folder(layer, table)
        rows = df.select(*self.scan_table(layer, table).columns)
        self._by_period(rows, period, together).write.options(**PACKED).partitionBy(PERIOD).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").parquet(folder)
        kept = {r[0] for r in df.select(period).distinct().collect()}
        for name in {name.removeprefix(f"{PERIOD}=") for name in self._list(folder)} & set(periods) - kept:
            df.limit(0).select(*rows.columns).write.mode("overwrite").parquet(f"{folder}/{PERIOD}={name}")

    @staticmethod
    def _by_period(df: DataFrame, period: Column, together: bool) -> DataFrame:
        def gather(rows: DataFrame) -> DataFrame:
            # Rows of a period go to few files; adaptive execution splits one too large for one writer.
            # A number moves with the rows, which is shorter than the period's name.
            return rows.withColumn(PERIOD, F.hash(period)).hint("rebalance", PERIOD).drop(PERIOD)

        rows = df if together else with_short_keys(df, HASH, gather) if HASH in df.columns else gather(df)
        return rows.withColumn(PERIOD, period).sortWithinPartitions(PERIOD, *[c for c in NEIGHBOURS if c in df.columns])

    # Rows kept between the steps of a job -----------------------------------------------------

    def store(self, name: str, df: DataFrame, period: Column | None = None) -> DataFrame:
        """Write rows for later steps, replacing earlier ones of that name, and return them read back.

        With `period`, rows of a period are written together, as `replace_periods` may then take them.
        """
        if period is not None:
            df = self._by_period(df, period, together=False).drop(PERIOD)
        self._made.add(name.split("/")[0])
        df.write.options(**PACKED).mode("overwrite").parquet(f"{self.root}/work/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/work/{name}")

    def stored(self, name: str) -> DataFrame | None:
        """Rows that a job has stored, in this process or before; None if they aren't complete."""
        path = f"{self.root}/work/{name}"
        return self.spark.read.parquet(path) if "_SUCCESS" in self._list(path) else None

    def forget(self, name: str) -> None:
        """Remove stored rows if this object wrote them; those of an earlier process stay."""
        if name in self._made:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/work/{name}")
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    # Reading ---------------------------------------------------------------------------------

    def has_table(self, layer: str, table: str) -> bool:
        return bool(self._copies(layer, table))

    def table_names(self, layer: str) -> list[str]:
        return sorted(name for name in self._list(f"{self.root}/{layer}") if self.has_table(layer, name))

    def scan_table(self, layer: str, table: str, periods: Collection[str] | None = None) -> DataFrame:
        """The table's rows; if `periods` is given, only those that are stored under these."""
        rows = self.spark.read.parquet(self._folder(layer, table))
        if periods is not None:
            rows = rows.where(F.col(PERIOD).cast("string").isin(list(periods)))
        return rows.drop(PERIOD)

    def publish_view(self, layer: str, table: str, name: str) -> None:
        """Name a published table for SQL in this session."""
        self.scan_table(layer, table).createOrReplaceTempView(name)

    def export_table(self, layer: str, table: str, name: str) -> None:
        """Copy a published table to a catalog, replacing the table `name` there.

        `name` may start with any catalog that the session is set up for.
        """
        self.scan_table(layer, table).write.mode("overwrite").saveAsTable(name)

    # Logs and histories ----------------------------------------------------------------------

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a history; earlier rows are never rewritten."""
        df.write.mode("append").parquet(f"{self.root}/meta/{table}")

    def scan_history(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/meta/{table}")

    def log_publish(self, layer: str, table: str) -> None:
        """Add a table that has just been written to the publish log."""
        self.append(self.scan_table(layer, table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), F.lit(self.run_id).alias("run_id"),
            F.localtimestamp().alias("published_at"), "row_count"), PUBLISH_LOG)

    def publish_history(self, table: str | None = None) -> DataFrame:
        log = self.scan_history(PUBLISH_LOG)
        return log if table is None else log.where(F.col("table_name") == F.lit(table))
