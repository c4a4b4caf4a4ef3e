"""A Parquet table with crash-safe, partition-level updates.

A partition (``part``) is a month, or a month of one bucket of stations. Overwriting partitions in
place deletes them first, so a crash can lose rows. Instead, an update writes the changed partitions
to a new folder, ``revision=<n>``, and only then publishes a commit that maps each partition to its
revision. Readers use the latest commit. Only one writer is supported at a time.
"""

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.functions.clock import month_start
from stationflow.sources import storage

Progress = int | str | None


class MonthlyTable:
    """A table at ``path``, partitioned by the month of ``time_column``, which must not be null.

    A new table also hashes its stations into ``buckets`` and records the ``settings`` used to
    produce its rows. An existing table keeps its stored bucket count and settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str = "ts",
        buckets: int = 1,
        settings: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._time_column = time_column
        self._notes = storage.Journal(spark, storage.join(path, "_notes"))
        self._first_note = {
            "parts": {},
            "progress": None,
            "buckets": buckets,
            "settings": settings,
        }

    @property
    def revision(self) -> int:
        """The number of committed updates; 0 if the table does not exist yet."""
        return self._notes.length

    @property
    def progress(self) -> Progress:
        """The input checkpoint recorded by the latest commit."""
        return self._note(self.revision)["progress"]

    @property
    def summary(self) -> DataFrame | None:
        """The input summary table committed with the latest update, if any."""
        revision = self.revision
        if not self._note(revision).get("has_summary"):
            return None
        return self._spark.read.parquet(self._summary_folder(revision))

    @property
    def settings(self) -> str | None:
        """The settings used to produce the rows, as recorded on the first write."""
        return self._note(self.revision).get("settings")

    @cached_property
    def buckets(self) -> int:
        """The number of station buckets per month."""
        return self._note(self.revision)["buckets"]

    def part(self, time_column: str | None = None) -> Column:
        """Return a row's partition key, which starts with the first day of its month."""
        month = month_start(F.col(time_column or self._time_column)).cast("string")
        return month if self.buckets == 1 else F.concat_ws("_", month, self._bucket())

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``part`` and repartition by it. Keeping that column avoids a shuffle on write."""
        return df.withColumn("part", self.part()).repartition("part")

    def parts_of(self, df: DataFrame, time_column: str | None = None) -> list[str]:
        """Collect the distinct partition keys of ``df``, at most one per month and bucket."""
        return [
            part for (part,) in df.select(self.part(time_column)).distinct().collect()
        ]

    def holders(self, revision: int | None = None) -> dict[str, int]:
        """Map each partition to the revision that wrote it, as of ``revision`` or the latest."""
        return self._note(revision or self.revision)["parts"]

    def parts_in_buckets_of(self, parts: Iterable[str]) -> list[str]:
        """Return the stored partitions, across all months, that share a bucket with ``parts``."""
        buckets = {part.partition("_")[2] for part in parts}
        commit = self._note(self.revision)
        return [part for part in commit["parts"] if part.partition("_")[2] in buckets]

    def read(
        self, parts: Iterable[str] | None = None, revision: int | None = None
    ) -> DataFrame:
        """Read a snapshot of all or selected partitions, as of ``revision`` or the latest.

        Later updates are not visible in the result.
        """
        revision = revision or self.revision
        if not revision:
            raise storage.MissingInputError(f"Cannot find a table at {self._path}")
        commit = self._note(revision)
        selected = (
            commit["parts"].keys()
            if parts is None
            else commit["parts"].keys() & set(parts)
        )
        folders = [
            self._folder(commit["parts"][part], part) for part in sorted(selected)
        ]
        return self._spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            *folders
        )

    def read_since(self, stations: DataFrame) -> DataFrame:
        """Read the partitions that may contain each station's rows from its ``since`` onward.

        A null ``since`` means no lower bound.
        """
        month = F.coalesce(month_start(F.col("since")).cast("string"), F.lit(""))
        first_months = dict(
            stations.groupBy(self._bucket()).agg(F.min(month)).collect()
        )

        def should_read(part: str) -> bool:
            month, _, bucket = part.partition("_")
            first_month = first_months.get(bucket or "0")
            return first_month is not None and month >= first_month

        return self.read(filter(should_read, self._note(self.revision)["parts"]))

    def replace(
        self,
        df: DataFrame,
        parts: Iterable[str] = (),
        progress: Progress = None,
        summary: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``parts``."""
        revision = self.revision + 1
        replaced_parts = set(parts)
        folder = storage.join(self._path, f"revision={revision}")
        if "part" not in df.columns:
            df = df.withColumn("part", self.part()).hint("rebalance", "part")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("part").parquet(folder)
        if summary is not None:
            summary.write.mode("overwrite").parquet(self._summary_folder(revision))

        prev_commit = self._note(revision - 1)
        part_revisions = {
            part: rev
            for part, rev in prev_commit["parts"].items()
            if part not in replaced_parts
        }
        for name in storage.list_child_names(self._spark, folder):
            if name.startswith("part="):
                part_revisions[name.removeprefix("part=")] = revision
        schema = df.drop("part").schema.jsonValue()
        commit = {"parts": part_revisions, "progress": progress, "schema": schema}
        self._notes.append(
            prev_commit | commit | {"has_summary": summary is not None}, revision
        )

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` with ``combine(existing, changes)``."""
        parts = self.parts_of(changes) if self.revision else []
        existing = self.read(parts) if self.revision else changes.limit(0)
        self.replace(combine(existing, changes), parts, progress)

    def superseded_folders(self, keep: int = 1) -> list[str]:
        """List the folders unreferenced by the last ``keep`` revisions, which can be expired."""
        revisions = range(1, self.revision + 1)
        older, retained = (
            {
                pair
                for revision in revision_range
                for pair in self._note(revision)["parts"].items()
            }
            for revision_range in (
                revisions[: -max(keep, 1)],
                revisions[-max(keep, 1) :],
            )
        )
        return sorted(
            self._folder(revision, part) for part, revision in older - retained
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("station"), self.buckets).cast("string")

    def _folder(self, revision: int, part: str) -> str:
        return storage.join(self._path, f"revision={revision}", f"part={part}")

    def _summary_folder(self, revision: int) -> str:
        return storage.join(self._path, "_summaries", str(revision))

    def _note(self, revision: int) -> dict:
        return self._notes.read(revision) or self._first_note
