"""Replace stored data atomically using blue/green directories."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from quayside.sources import files

_VERSION_MARKER_PREFIX = "/_VERSION_"


class Version(NamedTuple):
    """A committed version of the data."""

    number: int
    folder: str


class BlueGreenFolders:
    """Two alternating directories: readers use one while the next version is written to the other.

    An empty ``_VERSION_<n>`` marker commits a directory, and the highest version is active.
    Creating a file is atomic on every file system, whereas renaming a directory is not.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def live(self) -> Version | None:
        """Return the latest committed version, if any."""
        markers = files.matching(self.spark, f"{self.path}/*{_VERSION_MARKER_PREFIX}*")
        marker_parts = (marker.rpartition(_VERSION_MARKER_PREFIX) for marker in markers)
        return max(
            (Version(int(number), folder) for folder, _, number in marker_parts),
            default=None,
        )

    def idle(self) -> str:
        """Return the inactive directory, which may be overwritten."""
        active_version = self.live()
        return f"{self.path}/{'green' if active_version and active_version.folder.endswith('blue') else 'blue'}"

    def promote(self, folder: str, number: int | None = None) -> None:
        """Mark a fully written directory as active, using the next version number by default."""
        if number is None:
            number = active_version.number + 1 if (active_version := self.live()) else 1
        files.write_text(self.spark, f"{folder}{_VERSION_MARKER_PREFIX}{number}")
