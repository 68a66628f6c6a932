"""A bucketed Spark table that supports crash-safe overwrites of individual buckets."""

import hashlib
import json
import sys
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.types import StructType

from quayside.session import get_largest_input_bytes
from quayside.sources import files
from quayside.sources.catalog import build_location_clause

# Each bucket is sorted by a single task. Limit both bytes and rows, because the size on disk can
# be far smaller than the size in memory.
BUCKET_BYTES, BUCKET_ROWS = 128 << 20, 1_000_000
FEWEST_BUCKETS, MOST_BUCKETS = 4, 1 << 16


class BucketLayout(NamedTuple):
    """Metadata for one table version. Bucket ``b`` is in partition ``slot`` = ``2b`` or ``2b + 1``."""

    version: int = 0
    label: int = 0
    n_buckets: int = 0
    slots: tuple[int, ...] = ()


class BucketedTable:
    """A table hash-bucketed by ``key``, so that a join on that key shuffles only the other side.

    Each bucket is double-buffered across two partitions. A write fills the inactive partitions,
    then commits the new layout to one of two alternating metadata files. A crash at any point
    leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self._opened = None

    def layout(self) -> BucketLayout:
        """Return the latest committed layout, or version 0 if the table has never been written."""
        layouts = [BucketLayout()]
        for layout_path in files.matching(self.spark, f"{self.path}/_LAYOUT_*"):
            with suppress(json.JSONDecodeError):
                layouts.append(
                    BucketLayout(*json.loads(files.read_text(self.spark, layout_path)))
                )
        return max(layouts)

    def read(
        self, layout: BucketLayout, pruning_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a committed version, optionally only the buckets that ``pruning_keys`` hash to."""
        buckets = (
            range(layout.n_buckets)
            if pruning_keys is None
            else self._buckets(pruning_keys, layout)
        )
        rows = self.spark.table(self._open(layout))
        return rows.filter(_is_in("slot", [layout.slots[b] for b in buckets])).drop(
            "slot"
        )

    def write(
        self, rows: DataFrame, label: int, pruning_keys: DataFrame | None = None
    ) -> None:
        """Overwrite the buckets that ``pruning_keys`` hash to with ``rows``.

        Without ``pruning_keys``, recompute the bucket count and overwrite the whole table.
        """
        old_layout = self.layout()
        if pruning_keys is None:
            n_buckets = max(_choose_bucket_count(rows), old_layout.n_buckets)
            target_buckets = range(n_buckets)
        else:
            n_buckets = old_layout.n_buckets
            target_buckets = self._buckets(pruning_keys, old_layout)
        slots = list(
            old_layout.slots
            if n_buckets == old_layout.n_buckets
            else range(1, 2 * n_buckets, 2)
        )
        for bucket in target_buckets:
            slots[bucket] ^= 1
        new_layout = BucketLayout(old_layout.version + 1, label, n_buckets, slots)

        rows = rows.select(self.schema.names).repartition(n_buckets, self.key)
        rows = rows.withColumn("slot", 2 * self._bucket(n_buckets))
        rows = rows.withColumn(
            "slot", col("slot") + (~_is_in("slot", slots)).cast("int")
        )
        rows.write.insertInto(self._open(new_layout), overwrite=True)
        self._opened = None
        files.write_text(
            self.spark,
            f"{self.path}/_LAYOUT_{new_layout.version % 2}",
            json.dumps(new_layout),
        )

    def is_outgrown(self, layout: BucketLayout) -> bool:
        """Return whether the table needs a full rewrite with more buckets."""
        if layout.n_buckets in (0, MOST_BUCKETS):
            return not layout.n_buckets
        return _estimate_buckets_needed(self.read(layout)) > 2 * layout.n_buckets

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(F.hash(self.key), lit(n_buckets))

    def _buckets(self, rows: DataFrame, layout: BucketLayout) -> list[int]:
        keys = rows.select(
            col(self.key).cast(self.schema[self.key].dataType.simpleString())
        )
        return [
            row[0]
            for row in keys.select(self._bucket(layout.n_buckets)).distinct().collect()
        ]

    def _open(self, layout: BucketLayout) -> str:
        """Register the table and return its name. Spark keeps bucket specs only in the catalog."""
        location_clause = build_location_clause(
            self.spark, f"{self.path}/in_{layout.n_buckets}"
        )
        table_name = f"spark_catalog.default.buckets_{hashlib.sha256(location_clause.encode()).hexdigest()[:16]}"
        if self._opened != layout.version:
            columns = ", ".join(
                f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema
            )
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {table_name} ({columns}, slot int) USING parquet
                OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (slot)
                CLUSTERED BY (`{self.key}`) INTO {layout.n_buckets} BUCKETS {location_clause}"""
            )
            files.make_folder(self.spark, f"{self.path}/in_{layout.n_buckets}")
            self.spark.catalog.recoverPartitions(table_name)
            self._opened = layout.version
        return table_name


def _estimate_buckets_needed(rows: DataFrame) -> float:
    """Estimate the bucket count from input size or row count, whichever needs more buckets.

    Inputs that are not file-backed have no known size, so only their row count is used.
    """
    input_bytes = get_largest_input_bytes(rows)
    return max(
        input_bytes / BUCKET_BYTES if input_bytes < sys.maxsize else 0,
        rows.count() / BUCKET_ROWS,
    )


def _choose_bucket_count(rows: DataFrame) -> int:
    """Return the next power of two above the estimate, clamped to the allowed range."""
    n_buckets = 1 << int(_estimate_buckets_needed(rows)).bit_length()
    return min(max(n_buckets, FEWEST_BUCKETS), MOST_BUCKETS)


def _is_in(col_name: str, numbers: list[int]) -> Column:
    """Build a SQL ``IN`` predicate, avoiding the JVM call that ``isin`` makes for each value."""
    return (
        expr(f"{col_name} IN ({', '.join(map(str, numbers))})")
        if numbers
        else lit(False)
    )
