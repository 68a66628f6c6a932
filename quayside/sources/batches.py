"""Crash-safe Parquet tables that are updated incrementally in batches.

Batch ids are consecutive and start at 0. Each batch has its own directory and is committed only
once Spark writes its ``_SUCCESS`` marker. Writes are idempotent: rewriting a batch overwrites it,
so a retried micro-batch or a restarted job creates no duplicates.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, max_by, struct
from pyspark.sql.types import StructType

from quayside.errors import DataCheckError
from quayside.sources import files
from quayside.sources.buckets import BucketedTable, BucketLayout


class AppendTable:
    """An append-only table containing the union of all committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def next_batch(self) -> int:
        """Return the id following the last committed batch."""
        return self._first_missing(0)

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the next batch or overwrite the latest one, and return the rows read back."""
        self._require_turn(batch_id)
        df.select(self.schema.names).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/batch={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan(range(self.next_batch())).drop("batch")

    def _is_complete(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.path}/batch={batch_id}/_SUCCESS")

    def _first_missing(self, start_id: int) -> int:
        """Find the first uncommitted batch by exponential search, relying on consecutive ids."""
        step = 1
        while self._is_complete(start_id + step - 1):
            step *= 2
        candidates = range(start_id + step // 2, start_id + step - 1)
        return candidates.start + bisect_left(
            candidates, True, key=lambda batch_id: not self._is_complete(batch_id)
        )

    def _require_turn(self, batch_id: int) -> None:
        """Reject out-of-order batch ids.

        A stream that lost its checkpoint restarts at 0 and would overwrite committed batches.
        """
        if self._is_complete(batch_id + 1) or (
            batch_id and not self._is_complete(batch_id - 1)
        ):
            raise DataCheckError(
                f"batch {batch_id} is out of turn for the table at {self.path}"
            )

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "long")
        batch_paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        if not batch_paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_paths)
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, updated by upserts. Keys must not be null.

    A batch writes only changed rows. Every ``compact_every`` batches, the changes are compacted
    into a snapshot, so a reader merges one snapshot with a bounded number of small batches. The
    snapshot is bucketed by the first key and labelled with the first batch id it does not include.
    Key lookups never shuffle the snapshot, and compaction rewrites only the buckets that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_every = compact_every
        self._snapshot = BucketedTable(
            spark, f"{path}/snapshot", self.schema, self.keys[0]
        )

    def seed(self, df: DataFrame) -> bool:
        """Write the initial snapshot if none exists, and return whether it was written."""
        is_new = not self._snapshot.layout().version
        if is_new:
            self._snapshot.write(df, label=0)
        return is_new

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from the table."""
        self._snapshot.write(df, label=self.next_batch())

    def next_batch(self) -> int:
        """Return the id following the last committed batch."""
        return self._first_missing(self._snapshot.layout().label)

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the rows read back."""
        layout = self._snapshot.layout()
        if batch_id - layout.label >= self.compact_every:
            self._require_turn(batch_id)
            pending_batches = range(layout.label, batch_id)
            pruning_keys = (
                None
                if self._snapshot.is_outgrown(layout)
                else self._scan(pending_batches)
            )
            self._snapshot.write(
                self._merged(layout, pending_batches, pruning_keys),
                batch_id,
                pruning_keys,
            )
        return super().write(batch_id, df)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state preceding the in-progress batch ``before``.

        If given, ``among`` contains the values of the first key column to keep. This filter is
        applied before merging.
        """
        layout = self._snapshot.layout()
        before = self._first_missing(layout.label) if before is None else before
        return self._merged(layout, range(layout.label, before), among, among)

    def _merged(
        self,
        layout: BucketLayout,
        pending_batches: range,
        pruning_keys: DataFrame | None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if among is None else df.join(among, self.keys[0], "left_semi")

        updates = filter_by_keys(self._scan(pending_batches))
        if len(pending_batches) > 1:
            latest_row = max_by(struct(*self.schema.names), "batch").alias("row")
            updates = updates.groupBy(*self.keys).agg(latest_row).select("row.*")
        updates = updates.select(self.schema.names)
        if not layout.version:
            return updates
        snapshot = filter_by_keys(self._snapshot.read(layout, pruning_keys))
        return updates.unionByName(
            snapshot.join(self._scan(pending_batches), self.keys, "left_anti")
        )


class RevisableTable:
    """Per-group results, such as a listing's alerts, that later batches update or soft-delete."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._table = KeyedTable(spark, path, f"{schema}, withdrawn boolean", keys)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows that are not soft-deleted. See ``KeyedTable.read`` for the arguments."""
        return (
            self._table.read(before, among).filter(~col("withdrawn")).drop("withdrawn")
        )

    def revise(self, batch_id: int, group_keys: DataFrame, df: DataFrame) -> None:
        """Replace all rows for ``group_keys`` with ``df``, writing only the changes."""
        keys = self._table.keys
        existing = self.read(batch_id, group_keys)
        new_rows = df.select(*keys, struct(*existing.columns).alias("new"))
        old_rows = existing.select(*keys, struct(*existing.columns).alias("old"))
        changes = (
            new_rows.join(old_rows, keys, "full")
            .filter(~col("new").eqNullSafe(col("old")))
            .select(
                coalesce("new", "old").alias("row"), isnull("new").alias("withdrawn")
            )
        )
        self._table.write(batch_id, changes.select("row.*", "withdrawn"))
