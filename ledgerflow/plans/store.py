"""The stored log table and the loader that appends to it under its rules.

The table is append-only. Its data lies in folders: read-only seeds (an existing
export of the table) and one folder per load. Which of them belong to the table is
published as a version (see :mod:`ledgerflow.plans.versions`): a load, or a merge of
many small folders into a few large files, becomes visible in one step and an
interrupted one not at all. Several writers may load at the same time: before
publishing, a load compares its keys with what others published meanwhile.

Load rules, in order: a payload that is not one JSON object or lacks a required
field is quarantined with its reason; valid messages keep the earliest copy per
log key (transaction hash, log index); keys already stored are skipped; the rest
get fresh ids above every id given out so far, and the batch's load time. A batch
that is loaded again under its name is recognised by its content and stores nothing.

Stored keys are looked up in an index where there is one: the keys of a large
folder, split into buckets by hash, of which a load reads those its own keys fall in.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerflow.constants import LOG_KEY, RAW_EVENT_COLUMNS, RAW_EVENTS_SCHEMA
from ledgerflow.operators.dedupe import drop_stored_keys, earliest_per_key
from ledgerflow.operators.normalize import STORED_FIELDS, reject_reason, with_load_time
from ledgerflow.plans.versions import VersionLog
from ledgerflow.session import checkpoint_root

BATCH_COLUMN = "load_batch"
BUCKET_COLUMN = "key_bucket"

# Rows that a merged data file holds, some hundred megabytes.
ROWS_PER_FILE = 2_000_000
# Keys that one bucket of the index holds on average, and the most buckets a folder's index has.
KEYS_PER_BUCKET = 1_000_000
MOST_BUCKETS = 65_536
# Groups in which the rows of one load are numbered.
ID_GROUPS = 1024


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job ``name`` under the session's checkpoint directory.

    The checkpoint directory is the cluster's shared scratch space; a job never
    falls back to a machine-local folder.
    """
    base = checkpoint_root(spark)
    return f"{base.rstrip('/')}/ledgerflow/{name}-{uuid.uuid4().hex[:12]}"


@dataclass
class LoadReport:
    """What one load did with its input."""

    batch: str
    messages: int
    rejected: int
    duplicates: int
    already_stored: int
    stored: int

    def as_row(self) -> dict:
        return {name: value for name, value in asdict(self).items() if name != "batch"}


LOAD_COUNTS_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("messages", "rejected", "duplicates", "already_stored", "stored")]
)


def key_bucket(buckets: int) -> Column:
    """Bucket of a log key among ``buckets``, by hash."""
    return F.pmod(F.xxhash64(*LOG_KEY), F.lit(buckets))


class LogStore:
    """Append-only stored log table at ``root``, seeded by read-only ``seed_paths``.

    Where ``table`` is given (such as ``raw.events``), that name shows the current
    rows to SQL users of the session's catalog after every load.
    """

    def __init__(self, root: str, seed_paths: Sequence[str] = (), table: str | None = None):
        self.root = root.rstrip("/")
        self.seed_paths = list(seed_paths)
        self.table = table
        self.versions = VersionLog(f"{self.root}/versions")

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    def _new_folder(self, kind: str) -> str:
        return f"{self.root}/{kind}/{uuid.uuid4().hex}"

    def create_if_missing(self, spark: SparkSession) -> None:
        """Publish the table's first version, the seeds, unless the table exists; name it in the catalog."""
        if self.versions.latest(spark)[1] is None:
            start = self._new_folder("rows")
            spark.createDataFrame([], RAW_EVENTS_SCHEMA).write.parquet(start)
            folders = [{"path": start, "rows": 0, "files": 1}]
            top = 0
            for path in self.seed_paths:
                seed = spark.read.parquet(path)
                found = seed.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top")).first()
                folders.append({"path": path, "seed": True, "rows": found["n"], "files": len(seed.inputFiles())})
                top = max(top, int(found["top"] or 0))
            self.versions.publish(spark, 1, {"top_id": top, "folders": folders})
            self.show_in_catalog(spark)

    def state(self, spark: SparkSession) -> dict:
        """The current version: the largest id given out, and the folders that hold the table's rows."""
        self.create_if_missing(spark)
        return self.versions.latest(spark)[1]

    def change(self, spark: SparkSession, edit) -> dict:
        """Publish ``edit(state)``, which is asked again whenever another writer was faster."""
        self.create_if_missing(spark)
        while True:
            number, state = self.versions.latest(spark)
            state = edit(state)
            if self.versions.publish(spark, number + 1, state):
                return state

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored rows (nine columns) as of now."""
        return _rows_of(spark, self.state(spark)["folders"])

    def set_aside(self, rejects: DataFrame, batch: str) -> None:
        """Store messages that a load refuses, replacing those of an earlier try of the same batch."""
        (
            rejects.withColumn(BATCH_COLUMN, F.lit(batch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.rejects_path)
        )

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Messages set aside by the loads, with their reason and batch."""
        # Messages of different routes are identified by different columns.
        return spark.read.option("mergeSchema", "true").parquet(self.rejects_path)

    def show_in_catalog(self, spark: SparkSession) -> None:
        """Let ``table`` show the current version, creating its schema and name when missing.

        The name is a view over the live folders, replaced in one step. Rows get in by
        loads alone, which keep the table's rules.
        """
        if self.table is None:
            return
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.table.rpartition('.')[0] or 'default'}")
        shown = 0
        while True:
            number, state = self.versions.latest(spark)
            if number == shown:
                return
            own = f"{self.root}/rows/"
            names = [f["path"].removeprefix(own) for f in state["folders"] if f["path"].startswith(own)]
            paths = [f["path"] for f in state["folders"] if not f["path"].startswith(own)]
            paths.append(f"{own}{{{','.join(names)}}}")
            columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_EVENTS_SCHEMA)
            body = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{path}`" for path in paths)
            spark.sql(f"CREATE OR REPLACE VIEW {self.table} AS {body}")
            shown = number

    def stored_keys(self, spark: SparkSession, folders: Sequence[dict], wanted: DataFrame) -> DataFrame:
        """Log keys in ``folders``, all those among ``wanted`` included.

        Folders with an index are read in the buckets that ``wanted`` falls in only.
        """
        keys = _rows_of(spark, [f for f in folders if "keys" not in f]).select(*LOG_KEY)
        indexed = [f for f in folders if "keys" in f]
        if not indexed:
            return keys
        # Bucket counts are powers of two, so the finest ones tell all others. At most MOST_BUCKETS numbers.
        finest = max(f["buckets"] for f in indexed)
        touched = [r[0] for r in wanted.select(key_bucket(finest)).distinct().collect()]
        for folder in indexed:
            index = spark.read.parquet(folder["keys"])
            buckets = sorted({b % folder["buckets"] for b in touched})
            if len(buckets) < folder["buckets"]:
                index = index.where(F.col(BUCKET_COLUMN).isin(buckets))
            keys = keys.unionByName(index.select(*LOG_KEY))
        return keys

    def _write_index(self, spark: SparkSession, folder: dict, keys_per_bucket: int) -> dict:
        """``folder`` with an index of its keys, one file per bucket."""
        buckets = min(MOST_BUCKETS, 1 << (folder["rows"] // keys_per_bucket).bit_length())
        path = self._new_folder("keys")
        keys = _rows_of(spark, [folder]).select(*LOG_KEY, key_bucket(buckets).cast("int").alias(BUCKET_COLUMN))
        keys.repartition(BUCKET_COLUMN).write.partitionBy(BUCKET_COLUMN).parquet(path)
        return {**folder, "keys": path, "buckets": buckets}

    def index_keys(self, spark: SparkSession, keys_per_bucket: int = KEYS_PER_BUCKET) -> None:
        """Build the index of all seeds that have none, so that later loads need not scan them."""
        seeds = [f for f in self.state(spark)["folders"] if f.get("seed") and "keys" not in f]
        done = {f["path"]: self._write_index(spark, f, keys_per_bucket) for f in seeds if f["rows"]}
        if done:
            self.change(spark, lambda s: {**s, "folders": [done.get(f["path"], f) for f in s["folders"]]})

    def compact(
        self, spark: SparkSession, rows_per_file: int = ROWS_PER_FILE, keys_per_bucket: int = KEYS_PER_BUCKET
    ) -> int:
        """Merge folders of small files into files of ``rows_per_file`` rows; returns how many files the table has.

        The merged folder is written first and replaces the others in one published
        step. The replaced files stay where they are, since readers may still use them;
        :meth:`replaced` names them for removal later. Loads may go on meanwhile.
        """
        folders = self.state(spark)["folders"]
        small = [f for f in folders if f["rows"] < f["files"] * rows_per_file // 2]
        rows, files = sum(f["rows"] for f in small), sum(f["files"] for f in small)
        wanted = max(1, -(-rows // rows_per_file))
        if files > wanted:
            path = self._new_folder("rows")
            # Ranges are drawn from a first pass over the rows; the small files are opened in that one only.
            merging = _rows_of(spark, small).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                merged = merging.repartitionByRange(wanted, "block_number", "transaction_hash", "log_index")
                merged.sortWithinPartitions("block_number").write.parquet(path)
            finally:
                merging.unpersist()
            entry = {"path": path, "rows": rows, "files": len(spark.read.parquet(path).inputFiles())}
            entry = self._write_index(spark, entry, keys_per_bucket)
            gone = {f["path"] for f in small}

            def replace(state: dict) -> dict:
                live = {f["path"] for f in state["folders"]}
                if not gone <= live:
                    # Another merge was faster and took these folders; this one changes nothing.
                    return state
                return {**state, "folders": [entry, *(f for f in state["folders"] if f["path"] not in gone)]}

            folders = self.change(spark, replace)["folders"]
            self.show_in_catalog(spark)
        return sum(f["files"] for f in folders)

    def replaced(self, spark: SparkSession) -> list[str]:
        """Row folders below ``root`` that the current version does not use: merged, or left by stopped loads.

        A load that is still running has written its folder but not published it yet, so
        remove only folders that are older than any running load or reader.
        """
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        rows = hadoop.Path(f"{self.root}/rows")
        names = [f.getPath().getName() for f in rows.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(rows)]
        live = {f["path"] for f in self.state(spark)["folders"]}
        return [path for path in (f"{self.root}/rows/{name}" for name in names) if path not in live]


def _rows_of(spark: SparkSession, folders: Sequence[dict]) -> DataFrame:
    """The rows in ``folders`` with the stored columns; those of seeds are cast to the stored types."""
    own = [f["path"] for f in folders if not f.get("seed")]
    reader = spark.read.schema(RAW_EVENTS_SCHEMA)
    rows = reader.parquet(*own) if own else spark.createDataFrame([], RAW_EVENTS_SCHEMA)
    for folder in folders:
        if folder.get("seed"):
            seed = spark.read.parquet(folder["path"])
            rows = rows.unionByName(seed.select(*(F.col(f.name).cast(f.dataType) for f in RAW_EVENTS_SCHEMA.fields)))
    return rows


def assign_ids(rows: DataFrame, reserve) -> tuple[DataFrame, int]:
    """``rows`` with consecutive ids, without a global sort, and how many there are.

    ``reserve`` takes the number of rows and returns the id just below the first one.
    Rows are numbered within groups of their keys' hash, whose counts give each group its
    start. The order is that of the keys, so a task that runs again gives the same ids.
    ``rows`` is read twice: pass a cached or stored frame with one row per log key.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(key_bucket(ID_GROUPS)).count().collect()}
    total = sum(counts.values())
    start = reserve(total)
    starts = []
    for group in range(ID_GROUPS):
        starts.append(start)
        start += counts.get(group, 0)
    below = F.expr(f"array({','.join(f'{s}L' for s in starts)})")
    place = F.row_number().over(Window.partitionBy("_group").orderBy(*LOG_KEY))
    numbered = rows.withColumn("_group", key_bucket(ID_GROUPS).cast("int"))
    return numbered.withColumn("id", F.get(below, F.col("_group")) + place).drop("_group"), total


def _content(source_keys: Sequence[str]) -> Column:
    """A digest of a batch's messages that does not depend on their order."""
    return F.sum(F.xxhash64(*source_keys, "payload").cast("decimal(38,0)")).cast("string")


def load_events(
    spark: SparkSession,
    normalized: DataFrame,
    store: LogStore,
    batch: str,
    order: Sequence[str],
    source_keys: Sequence[str],
    on_error: str = "reject",
) -> LoadReport:
    """Load normalised messages into ``store`` as batch ``batch``.

    ``normalized`` carries the stored fields, ``ingested_at``, ``is_object`` and
    ``payload`` plus the message identity ``source_keys`` and the arrival
    ``order`` columns that pick the earliest copy of a log. With
    ``on_error="fail"`` a rejected message stops the load before any write. A missing
    column ``ingested_at`` is filled with the current time.
    """
    checked = with_load_time(normalized).withColumn("reason", reject_reason()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = checked.agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("reason").alias("rejected"),
            _content(source_keys).alias("content"),
        ).first()
        messages, rejected = int(totals["messages"]), int(totals["rejected"])
        if messages == 0:
            # An empty batch writes nothing at all.
            return LoadReport(batch=batch, messages=0, rejected=0, duplicates=0, already_stored=0, stored=0)
        known = store.state(spark)["folders"]
        for folder in known:
            if folder.get("batch") == batch and folder["content"] == totals["content"]:
                return LoadReport(batch=batch, **folder["report"])
        if rejected and on_error == "fail":
            raise ValueError(f"batch {batch}: {rejected} messages break the load rules")
        if rejected:
            store.set_aside(checked.where(F.col("reason").isNotNull()).select(*source_keys, "reason", "payload"), batch)
        keep_order = [*order, *[k for k in source_keys if k not in order]]
        valid = checked.where(F.col("reason").isNull()).select(*keep_order, *STORED_FIELDS, "ingested_at")
        candidates = earliest_per_key(valid, LOG_KEY, keep_order).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n_candidates = candidates.count()
            report = LoadReport(batch, messages, rejected, messages - rejected - n_candidates, n_candidates, 0)
            new = drop_stored_keys(candidates, store.stored_keys(spark, known, candidates), known_rows=n_candidates)
            _append(spark, store, new.select(*STORED_FIELDS, "ingested_at"), report, totals["content"], known)
        finally:
            candidates.unpersist()
    finally:
        checked.unpersist()
    return report


def append_new(spark: SparkSession, store: LogStore, rows: DataFrame, batch: str) -> LoadReport:
    """Append ``rows`` (the stored columns without ``id``) whose log keys the table lacks, with new ids.

    ``rows`` holds each key once. A missing column ``ingested_at`` is filled with the current time.
    """
    rows = with_load_time(rows).select(*STORED_FIELDS, "ingested_at").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = rows.count()
        known = store.state(spark)["folders"]
        new = drop_stored_keys(rows, store.stored_keys(spark, known, rows), known_rows=total)
        report = LoadReport(batch, total, 0, 0, total, 0)
        _append(spark, store, new, report, None, known)
    finally:
        rows.unpersist()
    return report


def _append(
    spark: SparkSession, store: LogStore, new: DataFrame, report: LoadReport, content: str | None, known: list[dict]
) -> None:
    """Write ``new`` with ids and publish it, without keys that were published since ``known`` was read.

    Moves the rows stored from ``report.already_stored`` to ``report.stored``.
    """

    def reserve(count: int) -> int:
        # The ids are taken before the rows are written, so no two loads share one.
        return store.change(spark, lambda s: {**s, "top_id": s["top_id"] + count})["top_id"] - count if count else 0

    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        numbered, count = assign_ids(new, reserve)
        if not count:
            return
        path = store._new_folder("rows")
        numbered.select(*RAW_EVENT_COLUMNS).write.parquet(path)
    finally:
        new.unpersist()
    candidates = report.already_stored
    seen = {f["path"] for f in known}
    while True:
        number, state = store.versions.latest(spark)
        others = [f for f in state["folders"] if f["path"] not in seen]
        if others:
            written = _rows_of(spark, [{"path": path}])
            left = drop_stored_keys(written, store.stored_keys(spark, others, written), known_rows=count)
            remaining = left.count()
            if remaining < count:
                path, count = store._new_folder("rows"), remaining
                left.write.parquet(path)
            seen |= {f["path"] for f in others}
        report.stored, report.already_stored = count, candidates - count
        if not count:
            return
        entry = {"path": path, "rows": count, "files": len(spark.read.parquet(path).inputFiles())}
        entry |= {"batch": report.batch, "content": content, "report": report.as_row()}
        if store.versions.publish(spark, number + 1, {**state, "folders": [*state["folders"], entry]}):
            store.show_in_catalog(spark)
            return
