"""A keyed Parquet table kept as immutable commits, in folders by key hash.

Plain Parquet has no transactions: overwriting a path that a query reads
deletes the data first. So every write goes to a new folder, and a version
becomes visible only when its commit record is written after the data job
has succeeded. A failed or interrupted write leaves an orphan folder that no
reader sees, and the previous version stays readable. One writer at a time
is assumed; two writers racing for a version number fail on the commit
record instead of overwriting each other.

A keyed table is cut into buckets by a hash of its key, as partition folders
of each commit. A commit is either a snapshot (all rows of some buckets) or a
delta (upserted rows only). Reads apply the deltas since a bucket's last
snapshot by key. A bucket gets a new snapshot once ``compact_every`` deltas
have touched it and they take a quarter of its snapshot's room, so rewriting
costs no more than a few times what was sent. Who knows the keys in question
reads only their rows (``read_near``).

The log records the batch id of each commit, which lets loaders and stream
sinks skip batches already applied. Storage is any folder Spark can write
(HDFS, object stores, a local disk in tests); rows and log records go through
Spark readers and writers.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators.joins import near_keys
from ordermart.operators.upsert import upsert
from ordermart.operators.versions import latest_per_key

COMMIT_SCHEMA = (
    "version BIGINT, kind STRING, folder STRING, batch_id BIGINT, buckets BIGINT, touched ARRAY<BIGINT>, schema STRING, note STRING, committed_at TIMESTAMP"
)
SNAPSHOT = "snapshot"
DELTA = "delta"
# Buckets of a new keyed table. A large table needs enough for one bucket's rows to be cheap to rewrite.
BUCKETS = 16
# Deltas are merged into a bucket's snapshot when they take this part of its room.
DELTA_SHARE = 0.25


@dataclass(frozen=True)
class Commit:
    """``folder`` sorts like ``version``. ``touched`` lists the buckets it wrote (a snapshot of all has none listed)."""

    version: int
    kind: str
    folder: str
    batch_id: int | None
    buckets: int
    touched: tuple[int, ...] | None
    schema: str
    note: str | None


class VersionedTable:
    """A table at ``path``; ``key`` names the upsert key for delta commits.

    ``buckets`` is for a new table; a stored one keeps its number. A table
    without a key has no buckets and takes whole replacements only.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | list[str] | None = None, compact_every: int = 8, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = [key] if isinstance(key, str) else (list(key) if key else None)
        self.compact_every = compact_every
        self.new_buckets = buckets if key else 1
        self._log: list[Commit] | None = None
        self._sizes: dict[str, dict[int, int]] = {}

    # -- log -------------------------------------------------------------
    def refresh(self) -> None:
        """Forget the cached log, e.g. after another job wrote to the table."""
        self._log = None

    def commits(self) -> list[Commit]:
        """Committed versions in order (the log is a handful of tiny JSON files).

        The log is read once and then kept up to date by this object's own
        commits; call ``refresh`` to see commits made elsewhere.
        """
        if self._log is None:
            self._log = self._read_log()
        return list(self._log)

    def _read_log(self) -> list[Commit]:
        try:
            log = (
                self.spark.read.schema(COMMIT_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(f"{self.path}/_commits")
            )
            rows = log.drop("committed_at").collect()
        except AnalysisException:
            return []
        found = [Commit(*r[:5], None if r.touched is None else tuple(r.touched), r.schema, r.note) for r in rows]
        return sorted(found, key=lambda c: c.version)

    def exists(self) -> bool:
        return bool(self.commits())

    def applied_batches(self) -> set[int]:
        return {c.batch_id for c in self.commits() if c.batch_id is not None}

    def version_of_batch(self, batch_id: int) -> int | None:
        """The last version that committed ``batch_id``, if any."""
        found = [c.version for c in self.commits() if c.batch_id == batch_id]
        return found[-1] if found else None

    def latest_version(self) -> int | None:
        commits = self.commits()
        return commits[-1].version if commits else None

    # -- buckets ---------------------------------------------------------
    def _bucket(self, keys: list[str], schema: StructType, buckets: int) -> Column:
        """The bucket of a key. Values are hashed in their stored types, as equal numbers of other types hash differently."""
        return F.pmod(F.xxhash64(*[F.col(k).cast(schema[k].dataType) for k in keys]), F.lit(buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``: at most as many numbers as the table has buckets."""
        return list(self._rows_by_bucket(rows))

    def _rows_by_bucket(self, rows: DataFrame) -> dict[int, int]:
        last = self.commits()[-1]
        schema = StructType.fromJson(json.loads(last.schema))
        found = rows.groupBy(self._bucket(self.key, schema, last.buckets).alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
        return {r.bucket: r.rows for r in found.orderBy("bucket").collect()}

    # -- reading ---------------------------------------------------------
    def _scan(self, commits: list[Commit]) -> DataFrame:
        """The rows of some commits as written, with ``_commit`` and ``_bucket``."""
        schema = StructType.fromJson(json.loads(commits[-1].schema)).add("_commit", "string").add("_bucket", "integer")
        paths = [f"{self.path}/data/_commit={c.folder}" for c in commits]
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*paths)

    def _layers(self, commits: list[Commit]) -> tuple[list[Commit | None], list[list[Commit]]]:
        """Per bucket, its last snapshot and the deltas that touched it since."""
        buckets = commits[-1].buckets
        base: list[Commit | None] = [None] * buckets
        later: list[list[Commit]] = [[] for _ in range(buckets)]
        for c in commits:
            for b in range(buckets) if c.touched is None else c.touched:
                if c.kind == SNAPSHOT:
                    base[b], later[b] = c, []
                else:
                    later[b].append(c)
        return base, later

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest), or only some of its buckets."""
        return self._read(version, buckets)

    def _read(
        self, version: int | None, buckets: list[int] | None, near: Callable[[DataFrame], DataFrame] = lambda rows: rows, near_sent: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """``near`` and ``near_sent`` pick stored and upserted rows before they are brought together by key."""
        commits = [c for c in self.commits() if version is None or c.version <= version]
        if not commits:
            raise FileNotFoundError(f"no committed version at {self.path}")
        base, later = self._layers(commits)
        wanted = range(len(base)) if buckets is None else buckets
        columns = StructType.fromJson(json.loads(commits[-1].schema)).names
        starts = F.array(*[F.lit(c.folder if c else "") for c in base])
        here = F.lit(True) if buckets is None else F.col("_bucket").isin(list(buckets))

        def rows(parts: list[list[Commit]], condition: Column) -> DataFrame | None:
            needed = sorted({c for part in parts for c in part}, key=lambda c: c.version)
            return self._scan(needed).where(here & condition) if needed else None

        bases = [[base[b]] for b in wanted if base[b]]
        one = buckets is None and len({c for (c,) in bases}) == 1
        stored = rows(bases, F.lit(True) if one else F.col("_commit") == F.get(starts, F.col("_bucket")))
        if stored is None:
            stored = self._scan(commits[-1:]).where(F.lit(False))
        sent = rows([later[b] for b in wanted], F.col("_commit") > F.get(starts, F.col("_bucket")))
        stored = near(stored.select(*columns))
        if sent is None:
            return stored
        if self.key is None:
            raise ValueError("a table with delta commits needs a key")
        newest = latest_per_key(near_sent(sent.drop("_bucket")), self.key, ["_commit"])
        return upsert(stored, newest.select(*columns), self.key)

    def read_near(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Every stored row with one of the keys of ``rows``, and possibly others. Only the buckets of these keys are read."""
        buckets = self._rows_by_bucket(rows)
        near = lambda stored: near_keys(stored, rows, self.key, sum(buckets.values()))
        return self._read(version, list(buckets), near, near)

    def read_where(self, rows: DataFrame, column: str, number: int, version: int | None = None) -> DataFrame:
        """Every stored row whose ``column`` occurs in ``rows``, which are ``number`` rows, and possibly others."""
        near = lambda stored: near_keys(stored, rows, [column], number)
        return near(self._read(version, None, near))

    def read_commit(self, *versions: int) -> DataFrame:
        """Only the rows that these versions wrote."""
        chosen = [c for c in self.commits() if c.version in versions]
        return self._scan(chosen).drop("_commit", "_bucket")

    def read_batches(self, last: int) -> DataFrame:
        """What each batch up to ``last`` wrote, with its ``batch_id`` and ``version``."""
        chosen = [c for c in self.commits() if c.batch_id is not None and c.batch_id <= last]
        number = lambda field: F.create_map(*[F.lit(x) for c in chosen for x in (c.folder, getattr(c, field))])[F.col("_commit")]
        return self._scan(chosen).withColumns({"batch_id": number("batch_id"), "version": number("version")}).drop("_commit", "_bucket")

    # -- writing ---------------------------------------------------------
    def _commit(
        self, df: DataFrame, kind: str, batch_id: int | None, touched: list[int] | None = None, note: str | None = None, accept: Callable[[], bool] | None = None
    ) -> int | None:
        commits = self.commits()
        version = commits[-1].version + 1 if commits else 0
        buckets = commits[-1].buckets if commits and kind == DELTA or touched is not None else self.new_buckets
        folder = f"{version:012d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.path}/data/_commit={folder}"
        if self.key:
            placed = df.withColumn("_bucket", self._bucket(self.key, df.schema, buckets))
            # Spark splits large buckets and joins small ones into tasks of similar size.
            placed.hint("rebalance", "_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(path)
        else:
            df.withColumn("_bucket", F.lit(0)).write.mode("errorifexists").partitionBy("_bucket").parquet(path)
        if accept is not None and not accept():
            return None
        schema = df.schema.json()
        commit = Commit(version, kind, folder, batch_id, buckets, None if touched is None else tuple(touched), schema, note)
        if kind == DELTA:
            touched = sorted(self._bucket_sizes(folder))
            commit = Commit(version, kind, folder, batch_id, buckets, tuple(touched), schema, note)
        values = (version, kind, folder, batch_id, buckets, touched, schema, note, dt.datetime.now(dt.timezone.utc))
        names = [c.split()[0] for c in COMMIT_SCHEMA.split(", ")]
        record = self.spark.range(1).select(*[F.lit(value).alias(name) for name, value in zip(names, values, strict=True)])
        record.coalesce(1).write.mode("errorifexists").json(f"{self.path}/_commits/{version:012d}")
        self._log = commits + [commit]
        return version

    def _bucket_sizes(self, folder: str) -> dict[int, int]:
        """The bytes that a commit holds of each bucket it wrote."""
        if folder not in self._sizes:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/data/_commit={folder}")
            files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
            sizes: dict[int, int] = {}
            while files.hasNext():
                file = files.next()
                place = file.getPath().getParent().getName()
                if place.startswith("_bucket="):
                    bucket = int(place.removeprefix("_bucket="))
                    sizes[bucket] = sizes.get(bucket, 0) + file.getLen()
            self._sizes[folder] = sizes
        return self._sizes[folder]

    def _due(self) -> list[int]:
        """The buckets whose deltas are to be merged into a new snapshot."""
        size = lambda commit, bucket: self._bucket_sizes(commit.folder).get(bucket, 0) if commit else 0
        many = [(b, base, deltas) for b, (base, deltas) in enumerate(zip(*self._layers(self.commits()))) if len(deltas) >= self.compact_every]
        return [b for b, base, deltas in many if sum(size(c, b) for c in deltas) >= DELTA_SHARE * size(base, b)]

    def replace(self, df: DataFrame, batch_id: int | None = None, note: str | None = None, accept: Callable[[], bool] | None = None) -> int | None:
        """Commit ``df`` as the whole table.

        ``accept`` is asked once all rows are written; if it declines, nothing
        is committed, the former version stays, and the result is None.
        ``note`` is kept in the log.
        """
        return self._commit(df, SNAPSHOT, batch_id, note=note, accept=accept)

    def merge(self, batch: DataFrame, batch_id: int | None = None, note: str | None = None) -> int:
        """Commit ``batch`` as upserted rows (one row per key), then compact the buckets that are due."""
        if self.key is None:
            raise ValueError("merge needs a key")
        if not self.exists():
            return self.replace(batch, batch_id, note)
        stored = StructType.fromJson(json.loads(self.commits()[-1].schema))
        version = self._commit(batch.select(*[F.col(f.name).cast(f.dataType) for f in stored]), DELTA, batch_id, note=note)
        due = self._due()
        return self._commit(self.read(buckets=due), SNAPSHOT, None, due) if due else version
