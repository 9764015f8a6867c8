"""Read input tables by logical name, using their declared schemas."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from liftboard.sources import files
from liftboard.sources.schemas import SOURCE_SCHEMAS

MAX_BYTES_PER_TRIGGER_CONF = "spark.liftboard.maxBytesPerTrigger"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has a different type."""


@dataclass(frozen=True)
class Sources:
    """Reader for an input directory that stores table ``name`` as ``name.parquet``, a Parquet file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, with a size limit per micro-batch."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name]).options(
            maxBytesPerTrigger=self.spark.conf.get(
                MAX_BYTES_PER_TRIGGER_CONF, str(64 * 2**30)
            ),
            # By default Spark skips files modified more than a week before the newest file it has seen.
            maxFileAge="36500d",
        )
        if files.is_file(self.spark, self.path(name)):
            # The file source rejects a path to a single file, but accepts a glob that matches it.
            return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return reader.parquet(self.path(name))

    def check(self, name: str) -> None:
        """Validate the stored schema up front, since ``read`` would silently fill missing columns with nulls."""
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()}, is {actual_types.get(field.name, 'missing')}"
            for field in SOURCE_SCHEMAS[name]
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")

    def fingerprint(self, *names: str) -> str:
        """Hash the tables' file listings to detect added or removed files, and rewrites of unpartitioned files."""
        return hashlib.sha256(
            repr([self._listing(name) for name in names]).encode()
        ).hexdigest()[:16]

    def _listing(self, name: str) -> list:
        entries = files.list_entries(self.spark, self.path(name))
        # Object stores have no directory modification times, so also list the files inside partitions.
        is_partitioned = any("=" in entry.name for entry in entries)
        return (
            [*entries, *sorted(self.read(name).inputFiles())]
            if is_partitioned
            else entries
        )

    @property
    def events(self) -> DataFrame:
        return self.read("raw_events")

    @property
    def assignments(self) -> DataFrame:
        return self.read("experiment_assignments")

    @property
    def experiments(self) -> DataFrame:
        return self.read("experiments")
