"""A keyed Parquet table that grows by the batches of a stream.

Each batch adds a folder with its changes and leaves those of earlier batches alone, so it
costs what it holds however large the table is.  A batch that runs again after a stop writes its
own folder anew, so its changes count once.  Readers take
the newest row of each key, or add up the changes where the rows are sums.  Compaction writes
that result as one more folder, from which reads then start; folders it replaces can be expired
by the storage's own retention rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from cardlake.operators.quality import first_per_key
from cardlake.session import join_path
from cardlake.sources.sinks import write_parquet

BATCH, BUCKET = "batch", "bucket"
CHANGES, WHOLE = "changes", "whole"
# Folders by key hash within a batch; a batch that looks up earlier rows reads only those it hits.
DEFAULT_BUCKETS = 64


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the calling job wrote itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


@dataclass(frozen=True)
class KeyedStore:
    """The table at ``path``.  Its ``sums`` are added up per key; without any, the newest row of a key counts."""

    path: str
    keys: tuple[str, ...]
    schema: StructType
    sums: tuple[str, ...] = ()
    buckets: int = DEFAULT_BUCKETS

    def _folder(self, kind: str, batch: int) -> str:
        return join_path(self.path, f"kind={kind}", f"{BATCH}={batch}")

    def _batches(self, spark: SparkSession, kind: str) -> list[int]:
        """Numbers of the batches whose write was completed."""
        fs, p = _fs(spark, join_path(self.path, f"kind={kind}"))
        if not fs.exists(p):
            return []
        found = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(p)]
        return sorted(b for b in found if table_exists(spark, join_path(self._folder(kind, b), "_SUCCESS")))

    def begun(self, spark: SparkSession, before: int) -> bool:
        """Whether a batch earlier than ``before`` is stored."""
        return any(b < before for kind in (WHOLE, CHANGES) for b in self._batches(spark, kind))

    def _write(self, rows: DataFrame, kind: str, batch: int) -> None:
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema])
        write_parquet(typed.withColumn(BUCKET, bucket_of(self.keys, self.buckets)), self._folder(kind, batch), (BUCKET,))

    def _read(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema.fields]).add(BATCH, LongType()).add(BUCKET, IntegerType())
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(*schema.names)

    def add(self, spark: SparkSession, batch: int, changes: DataFrame) -> DataFrame:
        """Stores the changes of a batch, at most one row per key, and returns them as stored.

        They are computed even where an earlier run stored them: that also commits the stream's state.
        """
        self._write(changes, CHANGES, batch)
        return self._read(spark, [self._folder(CHANGES, batch)]).select(*self.schema.names)

    def rows(self, spark: SparkSession, before: int | None = None, like: DataFrame | None = None) -> DataFrame:
        """The table as of now or as it was ``before`` a batch; with ``like``, only rows whose keys are in it."""
        whole, changes = ([b for b in self._batches(spark, kind) if before is None or b < before] for kind in (WHOLE, CHANGES))
        start = whole[-1:]
        stored = self._read(spark, [self._folder(WHOLE, b) for b in start]
                            + [self._folder(CHANGES, b) for b in changes if not start or b > start[0]])
        if like is not None:
            hit = [r[0] for r in like.select(bucket_of(self.keys, self.buckets)).distinct().collect()]
            stored = stored.where(F.col(BUCKET).isin(hit)).join(like.select(*self.keys), list(self.keys), "left_semi")
        if self.sums:
            return stored.groupBy(*self.keys).agg(*[F.sum(m).cast(self.schema[m].dataType).alias(m) for m in self.sums])
        return first_per_key(stored, self.keys, [F.col(BATCH).desc()]).select(*self.schema.names)

    def compact(self, spark: SparkSession) -> None:
        """Writes the table as of the last batch in one folder.  A stop leaves the table as it was."""
        batches = self._batches(spark, CHANGES)
        if batches and batches[-1] not in self._batches(spark, WHOLE):
            self._write(self.rows(spark), WHOLE, batches[-1])
