"""Sinks for streaming reports that survive restarts.

``KeyedLog`` keeps the latest row per key. Each micro-batch writes its
changed rows to its own ``epoch=N`` folder with overwrite, so a batch that
is replayed after a failure rewrites the same folder instead of adding rows;
the current table is the row of the highest epoch per key. ``compact``
writes that table as a snapshot ``upto=N``; later reads take the newest
snapshot plus only the epochs after it, pruned by the partition column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storagebench.session import glob_paths, path_exists


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


class KeyedLog:
    """Latest row per key, kept as one folder per micro-batch plus snapshots.

    With ``compact_every`` set, every that many epochs the writer also
    writes a snapshot, so reads of a long-running stream scan the newest
    snapshot and at most ``compact_every`` epoch folders.
    """

    def __init__(self, path: str, keys: list[str], compact_every: int | None = 50):
        self.path = path.rstrip("/")
        self.snapshot_path = self.path + "-snapshots"
        self.keys = keys
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")
        if self.compact_every and epoch_id > 0 and epoch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, batch.columns)

    def write_changes(self, batch: DataFrame, epoch_id: int, enters: Column | None = None) -> None:
        """Write only rows that differ from what the log holds for their keys.

        A key re-emitted with unchanged values adds nothing. Rows are compared
        null-safely on every column, restricted to the batch's keys. With ``enters``,
        a key comes into the log only with a row that meets this condition; from then
        on all its changes are written.
        """
        spark = batch.sparkSession
        columns = batch.columns
        earlier = self._earlier(spark, columns, epoch_id)
        if enters is not None:
            entering = batch.where(enters)
            if earlier is not None:
                entering = entering.unionByName(batch.where(~enters).join(earlier.select(*self.keys), self.keys, "left_semi").select(*columns))
            batch = entering
        if earlier is not None:
            keys = batch.select(*self.keys).distinct()
            known = earlier.join(keys, self.keys, "left_semi").select(*columns).distinct()
            same = None
            for c in columns:
                cond = batch[c].eqNullSafe(known[c])
                same = cond if same is None else same & cond
            batch = batch.join(known, same, "left_anti")
        self.write_batch(batch, epoch_id)

    def _earlier(self, spark: SparkSession, columns: list[str], epoch_id: int) -> DataFrame | None:
        """The rows that held before ``epoch_id``: the newest snapshot and the epochs since."""
        log = _read_or_none(spark, self.path)
        return None if log is None else self.read(spark, columns, before=epoch_id)

    def _snapshot(self, spark: SparkSession, before: int | None) -> tuple[DataFrame | None, int]:
        snaps = _read_or_none(spark, self.snapshot_path)
        if snaps is None:
            return None, -1
        if before is not None:
            snaps = snaps.where(F.col("upto") < before)
        upto = snaps.agg(F.max("upto")).first()[0]
        if upto is None:
            return None, -1
        return snaps.where(F.col("upto") == upto).drop("upto").withColumn("epoch", F.lit(upto)), upto

    def read(self, spark: SparkSession, columns: list[str], before: int | None = None) -> DataFrame:
        """The latest row per key: newest snapshot plus the epochs written after it, up to epoch ``before``."""
        snapshot, upto = self._snapshot(spark, before)
        log = _read_or_none(spark, self.path)
        if log is not None and before is not None:
            log = log.where(F.col("epoch") < before)
        parts = []
        if log is not None:
            parts.append(log.where(F.col("epoch") > upto).select(*columns, "epoch"))
        if snapshot is not None:
            parts.append(snapshot.select(*columns, "epoch"))
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        value = F.struct(*[F.col(c) for c in columns if c not in self.keys])
        latest = merged.groupBy(*self.keys).agg(F.max_by(value, "epoch").alias("_v"))
        return latest.select(*[F.col(k) for k in self.keys], "_v.*").select(*columns)

    def compact(self, spark: SparkSession, columns: list[str]) -> int:
        """Write the current table as snapshot ``upto=N`` (N = newest epoch); returns N.

        Epoch folders are left in place; reads simply stop scanning those at
        or below the newest snapshot.
        """
        log = _read_or_none(spark, self.path)
        if log is None:
            return -1
        newest = log.agg(F.max("epoch")).first()[0]
        current = self.read(spark, columns)
        current.write.mode("overwrite").parquet(f"{self.snapshot_path}/upto={newest}")
        return newest


def _complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Epochs whose files have all arrived: Spark marks a folder when its write is committed."""
    return sorted(int(marker.rsplit("/", 2)[1].removeprefix("epoch=")) for marker in glob_paths(spark, f"{path}/epoch=*/_SUCCESS"))


def write_version(path: str):
    """A ``foreachBatch`` function that writes each batch as a new version of the table at ``path``.

    Readers take the newest complete version, so they never find the table missing or
    half written. A batch that is replayed leaves a version that is already complete.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id not in _complete_versions(batch.sparkSession, path):
            batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def newest_version(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version written by ``write_version``."""
    versions = _complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version below {path}")
    return spark.read.parquet(f"{path}/epoch={versions[-1]}")
