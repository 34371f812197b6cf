"""Append-only output directories made up of atomic, numbered commits."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from milepost.folders import Folder
from milepost.operators.joins import lookup_join

COMMIT = "commit"


class Batch(NamedTuple):
    """Identifier of a micro-batch in a streaming application."""

    application: str
    number: int


class CommitLog:
    """Files under ``<path>/commit=<n>/``, readable by any Spark reader as a partitioned table.

    Each commit is written to a hidden staging directory and then renamed, so readers never see a
    partial commit. A stream that is the only writer uses batch IDs as commit IDs, while streams
    that share a log use ``send``; both make batch replays idempotent. Like Spark checkpoints, this
    requires a file system with atomic rename.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._format = file_format
        self._options = dict(options or {})
        self._partition_by = list(partition_by) or None
        self._newest: int | None = None
        self._last_batches: dict[str, int] = {}

    def commits(self) -> list[int]:
        """Return all commit IDs in ascending order."""
        return sorted(
            int(name.partition("=")[2]) for name in self.folder.find(f"{COMMIT}=*")
        )

    def path_of(self, commit_id: int) -> str:
        """Return the path of a commit's directory."""
        return f"{self.folder.path}/{COMMIT}={commit_id}"

    def size(self, partition_dirs: Iterable[str]) -> int:
        """Return the total size of the given partition directories in bytes."""
        return sum(map(self.folder.size, partition_dirs))

    def append(
        self,
        df: DataFrame,
        commit_id: int | None = None,
        empty_parts: Sequence[str] = (),
    ) -> None:
        """Write ``df`` as a commit, by default with the next available ID. No-op if the ID exists.

        ``empty_parts`` lists partition directories to create even if they contain no rows.
        """
        if commit_id is not None and self.folder.exists(f"{COMMIT}={commit_id}"):
            return
        staging_dir = f"_pending-{uuid.uuid4().hex}"
        writer = df.to(self.schema).write.format(self._format).options(**self._options)
        writer.save(f"{self.folder.path}/{staging_dir}", partitionBy=self._partition_by)
        for partition_dir in empty_parts:
            self.folder.create(f"{staging_dir}/{partition_dir}")
        for candidate_id in (
            iter(self._next_commit, None) if commit_id is None else [commit_id]
        ):
            with suppress(FileExistsError):
                self.folder.rename(staging_dir, f"{COMMIT}={candidate_id}")
                return

    def send(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` with a marker for ``batch``, if given. Skips batches already committed."""
        if batch is None:
            self.append(df)
        elif not self._holds(batch):
            self.append(df, empty_parts=[f"_batch-{batch.application}-{batch.number}"])

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not yet in the log, making reruns idempotent."""
        self.append(
            lookup_join(df, self.read().select(*keys), keys, "anti", match_nulls=True)
        )

    def read(self) -> DataFrame:
        """Read the rows of all commits."""
        return self.read_commits(self.commits()).drop(COMMIT)

    def read_latest(self) -> DataFrame:
        """Read the latest commit, for outputs where each run writes a full snapshot."""
        latest_ids = self.commits()[-1:]
        if not latest_ids:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self.read_commits(latest_ids).drop(COMMIT)

    def read_commits(self, commit_ids: Sequence[int]) -> DataFrame:
        """Read the given commits, with each row's commit ID in ``commit``."""
        return self.read_parts([f"{COMMIT}={commit_id}" for commit_id in commit_ids])

    def read_parts(self, partition_dirs: Sequence[str]) -> DataFrame:
        """Read the given partition directories, with each row's commit ID in ``commit``."""
        schema = StructType([*self.schema, StructField(COMMIT, LongType())])
        if not partition_dirs:
            empty_array = array().cast(ArrayType(schema))
            return self.spark.tvf.inline(empty_array).limit(0)
        reader = (
            self.spark.read.format(self._format).schema(schema).options(**self._options)
        )
        paths = [
            f"{self.folder.path}/{partition_dir}" for partition_dir in partition_dirs
        ]
        return reader.load(paths, basePath=self.folder.path).select(*schema.names)

    def read_stream(self) -> DataFrame:
        """Read the log as a streaming DataFrame for downstream jobs."""
        self.folder.create()
        reader = self.spark.readStream.format(self._format).schema(self.schema)
        return reader.load(self.folder.path, recursiveFileLookup=True, **self._options)

    def _holds(self, batch: Batch) -> bool:
        self._next_commit()
        return batch.number <= self._last_batches.get(batch.application, -1)

    def _next_commit(self) -> int:
        """Return the next available commit ID, scanning only commits made since the last call."""
        if self._newest is None or not self.folder.exists(f"{COMMIT}={self._newest}"):
            self._newest = max(self.commits(), default=-1)
            self._note_batches("*")
        while self.folder.exists(f"{COMMIT}={self._newest + 1}"):
            self._newest += 1
            self._note_batches(str(self._newest))
        return self._newest + 1

    def _note_batches(self, commit_glob: str) -> None:
        for marker in self.folder.find(f"{COMMIT}={commit_glob}/_batch-*"):
            application, _, batch_id = marker.partition("/_batch-")[2].rpartition("-")
            last_batch_id = self._last_batches.get(application, -1)
            self._last_batches[application] = max(last_batch_id, int(batch_id))
