"""Data lake paths and catalog table names for job output."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quayside.errors import SourceError
from quayside.sources import files
from quayside.sources.scratch import scratch_folder


@dataclass(frozen=True)
class Lake:
    """A data lake root on any Hadoop file system, with a fixed path for each dataset.

    ``namespace`` is the catalog schema of the published tables; by default it is derived from
    the root, so two lakes never share a table. ``bronze_dir`` points to a Bronze layer stored
    outside the root.
    """

    root: str
    namespace: str | None = None
    table_format: str = "parquet"
    bronze_dir: str | None = None

    def __post_init__(self) -> None:
        if set(self.root) & set("*?[]{}\\"):
            raise SourceError(
                f"Spark would read the lake root {self.root} as a glob pattern"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared folder for runs that do not specify one."""
        root = scratch_folder(spark, "lake")
        files.make_folder(spark, root)
        return cls(root)

    @property
    def bronze(self) -> str:
        """The directory of raw tables, with the same layout as a job's ``data_dir``."""
        return self.bronze_dir or self.path("bronze")

    @property
    def schema(self) -> str:
        """The catalog schema that contains this lake's tables."""
        return (
            self.namespace
            or f"lake_{hashlib.sha256(self.path().encode()).hexdigest()[:12]}"
        )

    def path(self, *parts: str) -> str:
        """Return a path under the root, such as ``path("silver", "declarations")``."""
        return "/".join([self.root.rstrip("/"), *parts])

    def table(self, name: str) -> str:
        """Return the schema-qualified name of a published table."""
        return f"{self.schema}.{name}"
