"""Stored tables on a Hadoop-compatible file system (local, HDFS, object stores).

Two layouts, both readable by plain ``spark.read.parquet`` on the files they point at:

*Append-only, partitioned by load date (bronze).* Each append is written by Spark to a
hidden staging folder (names starting with ``_`` are skipped by Spark's file listing)
and then moved into ``<table>/_ingested_date=<D>/_load_id=<id>/`` with a single
directory rename. Readers see all of an append or none of it, and the presence of that
folder is the record that the load happened, so a restarted job can skip it. This needs a
file system that renames folders atomically, as HDFS and local ones do; most object stores
copy file by file, and a reader may then see part of an append.

*Versioned (silver and gold).* A write goes to a new folder ``<table>/v<N>-<id>/``; it
becomes current only when the write-once commit file ``<table>/_commits/<N>`` naming it is
created. Readers resolve the latest commit, so they never see a half-written version, and a
failed write leaves only an unreferenced folder. A commit names one base folder and, after
it, folders of changes: new rows, and rows that replace or delete those of their key. The two
kinds lie in folders of their own, so readers find the keys replaced, mostly few, without looking
at the new rows. They leave out what was replaced by an anti-join, so other rows are neither sorted
nor shuffled and filters reach their scan. An upsert costs what its rows cost, whatever the table
holds; :func:`tidy` folds many changes together. No path is ever overwritten, and old versions
are kept for readers still holding them until :func:`remove_unneeded` is called.

Changed rows are stored with the row they replace (``_before``), which gives reports kept by
differences, and change feeds, both sides of every change without another look at the table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshlake.session import store_once
from freshlake.specs import INGESTED_DATE, SOURCE_FILE

LOAD_ID = "_load_id"
_COMMITS = "_commits"
_STAGING = "_staging"
_WITHDRAWN = "_withdrawn"
_REPLACED = "_replaced"
_MERGING = "_merging"
_MERGED = "_merged"
_RANGES = "_ranges"
_COLUMNS = "_columns"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for NULL
_FOLDER = "_folder"
DELETED = "_deleted"
BEFORE = "_before"
REPLACES = "_replaces"  # whether a changed row takes the place of an older one
COMPRESSION = "zstd"  # of stored tables, which are written once and kept long
MANY_ROWS = 2_000_000  # rows from which a lookup compares keys alone before it reads whole rows
MAX_CHANGES = 16  # folders of changes that readers merge before tidy() folds them

# The data files of a version's folder; those of changes lie one level deeper.
DATA_FILES = f"{{part-*,{REPLACES}=*/part-*}}"

# Folders that this process has written, the only ones it ever removes.
_made: set[str] = set()


class FileSystem:
    """The Hadoop file system behind a path, through the session's JVM gateway."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_cls = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _p(self, path: str):
        return self._path_cls(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._p(path)))

    def glob(self, pattern: str) -> list[str]:
        found = self._fs.globStatus(self._p(pattern))
        return sorted(str(s.getPath().toString()) for s in (found or []))

    def has_match(self, pattern: str) -> bool:
        return len(self._fs.globStatus(self._p(pattern)) or []) > 0

    def size_and_files(self, folder: str) -> tuple[int, int]:
        """Bytes and number of the data files of a version's ``folder``."""
        found = self.file_sizes(f"{folder}/{DATA_FILES}")
        return sum(found.values()), len(found)

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Path and bytes of the files that match."""
        found = self._fs.globStatus(self._p(pattern)) or []
        return {str(s.getPath().toString()): int(s.getLen()) for s in found}

    def remove_made(self, folder: str) -> bool:
        """Remove a folder written by this process; False for any other, which stays."""
        if folder not in _made:
            return False
        _made.discard(folder)
        return bool(self._fs.delete(self._p(folder), True))

    def create_once(self, path: str, text: str) -> bool:
        """Create a small file that must not exist yet; False if it already does."""
        if self.exists(path):
            return False
        out = self._fs.create(self._p(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def read_lines(self, path: str) -> list[str]:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            while (line := reader.readLine()) is not None:
                lines.append(str(line))
            return lines
        finally:
            stream.close()


# --- append-only, partitioned by load date ---------------------------------------------

def load_folder(table_root: str, load_date: dt.date, load_id: str) -> str:
    return f"{table_root}/{INGESTED_DATE}={load_date.isoformat()}/{LOAD_ID}={load_id}"


def is_loaded(spark: SparkSession, table_root: str, load_date: dt.date, load_id: str) -> bool:
    """Whether the append ``load_id`` of ``load_date`` is in the table."""
    return FileSystem(spark, table_root).exists(load_folder(table_root, load_date, load_id))


def append_partition(df: DataFrame, table_root: str, load_date: dt.date, load_id: str,
                     hook=None) -> int:
    """Append ``df`` (without ``_ingested_date``) as the load ``load_id`` of ``load_date``.

    Returns the rows appended, counted by an observation on the write itself. Appending
    an id that is already loaded raises, so a load is never applied twice.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, table_root)
    target = load_folder(table_root, load_date, load_id)
    if fs.exists(target):
        raise FileExistsError(f"load {load_id} of {load_date} is already in {table_root}")
    staging = f"{table_root}/{_STAGING}/{uuid.uuid4().hex}"
    obs = Observation(f"append-{uuid.uuid4().hex}")
    df.drop(INGESTED_DATE).observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(staging, compression=COMPRESSION)
    if hook:
        hook("bronze_staged", table_root, load_date)
    fs.mkdirs(f"{table_root}/{INGESTED_DATE}={load_date.isoformat()}")
    if not fs.rename(staging, target):
        raise OSError(f"could not move {staging} to {target}")
    _made.add(target)
    return int(obs.get["rows"])


def append_partitions(df: DataFrame, table_root: str, load_dates: list[dt.date] | None, load_id: str,
                      hook=None) -> int:
    """Append the rows of several load dates (``df`` has ``_ingested_date``) in one write.

    Spark writes all of them to one staging folder, partitioned by load date; each date
    is then committed on its own by moving its partition folder into place, so a stop
    part-way leaves every date either fully loaded or not at all. Returns rows written.

    Without ``load_dates``, these are the dates that ``df`` has, but for those which this load
    already committed. They are known from the staged folders, so ``df`` is computed once.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, table_root)
    staging = f"{table_root}/{_STAGING}/{uuid.uuid4().hex}"
    obs = Observation(f"append-{uuid.uuid4().hex}")
    # No repartition by date: each task writes the dates its input splits hold, so one
    # large load date is still written by many tasks.
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy(INGESTED_DATE).parquet(
        staging, compression=COMPRESSION)
    rows = int(obs.get["rows"])
    if hook:
        hook("bronze_staged", table_root, None)
    if load_dates is None:
        staged = [dt.date.fromisoformat(day) for name in fs.list_names(staging) if name.startswith(f"{INGESTED_DATE}=")
                  and (day := name.split("=")[1]) != NO_VALUE]
        load_dates = [day for day in staged if not fs.exists(load_folder(table_root, day, load_id))]
    for day in load_dates:
        target = load_folder(table_root, day, load_id)
        fs.mkdirs(f"{table_root}/{INGESTED_DATE}={day.isoformat()}")
        staged = f"{staging}/{INGESTED_DATE}={day.isoformat()}"
        if fs.exists(staged):
            if not fs.rename(staged, target):
                raise OSError(f"could not move {staged} to {target}")
        else:
            fs.mkdirs(target)  # a load with no rows is still a completed load
        _made.add(target)
        if hook:
            hook("bronze_committed", table_root, day)
    return rows


def read_partitioned(spark: SparkSession, table_root: str, feed_schema: T.StructType,
                     folder: str | None = None, load_id: bool = False) -> DataFrame:
    """All loads of an append-only table, or the one in ``folder``: feed columns,
    ``_ingested_date``, ``_source_file`` and, if asked for, ``_load_id``.

    The load date comes from the folder's name, not as a literal, so that Spark reuses the
    code it compiled for the load before."""
    schema = T.StructType(list(feed_schema.fields) + [
        T.StructField(SOURCE_FILE, T.StringType()),
        T.StructField(INGESTED_DATE, T.DateType()),
        T.StructField(LOAD_ID, T.StringType()),
    ])
    columns = [f.name for f in feed_schema.fields] + [INGESTED_DATE, SOURCE_FILE] + [LOAD_ID] * load_id
    if not FileSystem(spark, table_root).glob(folder or f"{table_root}/{INGESTED_DATE}=*/{LOAD_ID}=*"):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).option("basePath", table_root).parquet(folder or table_root).select(*columns)


def added_columns(spark: SparkSession, table_root: str) -> list[str]:
    """Names of the columns that an append-only table has gained, in their order."""
    fs, folder = FileSystem(spark, table_root), f"{table_root}/{_COLUMNS}"
    return [name for record in fs.list_names(folder) for name in json.loads("".join(fs.read_lines(f"{folder}/{record}")))]


def add_columns(spark: SparkSession, table_root: str, names: list[str]) -> None:
    """Record that an append-only table has further columns. No stored file changes: rows written
    before hold NULL there."""
    fs, folder = FileSystem(spark, table_root), f"{table_root}/{_COLUMNS}"
    fs.mkdirs(folder)
    if not fs.create_once(f"{folder}/{len(fs.list_names(folder)):08d}", json.dumps(names) + "\n"):
        raise RuntimeError(f"another writer added columns to {table_root}")


def load_dates(spark: SparkSession, table_root: str) -> list[dt.date]:
    """Load dates that an append-only table holds, ascending."""
    found = FileSystem(spark, table_root).glob(f"{table_root}/{INGESTED_DATE}=*")
    return sorted(dt.date.fromisoformat(path.rsplit("=", 1)[1]) for path in found)


def withdraw_date(spark: SparkSession, table_root: str, day: dt.date) -> bool:
    """Take a load date out of an append-only table with one rename. Its files stay in a hidden
    folder, from which they can be put back. False if the table has no such date."""
    fs = FileSystem(spark, table_root)
    folder = f"{table_root}/{INGESTED_DATE}={day.isoformat()}"
    if not fs.exists(folder):
        return False
    fs.mkdirs(f"{table_root}/{_WITHDRAWN}")
    if not fs.rename(folder, f"{table_root}/{_WITHDRAWN}/{day.isoformat()}-{uuid.uuid4().hex[:12]}"):
        raise OSError(f"could not withdraw {folder}")
    return True


def rewrite_partitions(df: DataFrame, table_root: str) -> list[str]:
    """Put other rows in place of those of an append-only table; ``df`` is computed from all its
    rows and has their ``_ingested_date`` and ``_load_id``.

    All loads are written before the first is exchanged, by moving its old folder aside and the
    new one into place. A stop in between leaves the old folder in ``_replaced``; the next call
    puts it back first. Old folders are removed if this process wrote them; the others are
    returned, for the operator to remove.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, table_root)
    staging, aside = f"{table_root}/{_STAGING}/{uuid.uuid4().hex}", f"{table_root}/{_REPLACED}"
    df.write.partitionBy(INGESTED_DATE, LOAD_ID).parquet(staging, compression=COMPRESSION)
    for target in fs.glob(f"{table_root}/{INGESTED_DATE}=*/{LOAD_ID}=*"):
        load = "/".join(target.rsplit("/", 2)[1:])
        fs.mkdirs(f"{aside}/{load}".rsplit("/", 1)[0])
        if not fs.rename(target, f"{aside}/{load}"):
            raise OSError(f"could not move {target}")
        if fs.exists(f"{staging}/{load}"):
            fs.rename(f"{staging}/{load}", f"{table_root}/{load}")
        else:
            fs.mkdirs(f"{table_root}/{load}")
        if f"{table_root}/{load}" in _made:
            _made.add(f"{aside}/{load}")
        _made.add(f"{table_root}/{load}")
    return [f for f in fs.glob(f"{aside}/*/*") if not fs.remove_made(f"{aside}/" + "/".join(f.rsplit("/", 2)[1:]))]


def restore_replaced(spark: SparkSession, table_root: str) -> None:
    """Put back loads that a stopped :func:`rewrite_partitions` had moved aside only."""
    fs = FileSystem(spark, table_root)
    for old in fs.glob(f"{table_root}/{_REPLACED}/*/*"):
        target = f"{table_root}/" + "/".join(old.rsplit("/", 2)[1:])
        if not fs.exists(target):
            fs.rename(old, target)


def finish_merging(spark: SparkSession, table_root: str) -> None:
    """Bring a stopped :func:`merge_small_files` to an end: dates that it had moved aside only are
    put back, and files that it had replaced are put away."""
    fs = FileSystem(spark, table_root)
    for old in fs.glob(f"{table_root}/{_MERGING}/*"):
        name = old.rsplit("/", 1)[1]
        target = f"{table_root}/{name}"
        if fs.exists(target):
            fs.mkdirs(f"{table_root}/{_MERGED}")
            target = f"{table_root}/{_MERGED}/{name}-{uuid.uuid4().hex[:12]}"
        if not fs.rename(old, target):
            raise OSError(f"could not move {old} to {target}")


def merge_small_files(spark: SparkSession, table_root: str, feed_schema: T.StructType, small: int = 32 << 20,
                      hook=None) -> list[str]:
    """Rewrite every load date of an append-only table that has two or more data files under
    ``small`` bytes, with files of about twice that size, or one. Rows and lineage stay.

    All dates are written before the first is exchanged, by moving its old folder aside and the new
    one into place. Nothing else may use the table meanwhile. After a stop in between, the next call,
    or :func:`finish_merging`, makes the table whole. The loads merged count as loaded still.
    Old files are removed if this process wrote them; the folders with others are returned, for the
    operator to remove.
    """
    finish_merging(spark, table_root)
    fs = FileSystem(spark, table_root)
    sizes: dict[str, list[int]] = {}
    for path, size in fs.file_sizes(f"{table_root}/{INGESTED_DATE}=*/{LOAD_ID}=*/part-*").items():
        sizes.setdefault(path.rsplit("/", 3)[1], []).append(size)
    files = {name: max(1, sum(found) // (2 * small)) for name, found in sizes.items() if sum(s < small for s in found) > 1}
    if not files:
        return []
    days = [(dt.date.fromisoformat(name.split("=")[1]), n) for name, n in files.items()]
    counts = spark.createDataFrame(days, "_day date, _files bigint")
    rows = read_partitioned(spark, table_root, feed_schema).where(F.col(INGESTED_DATE).isin([day for day, _ in days]))
    # Rows go to a date's files in turn, so that these are of equal size.
    numbered = rows.withColumn("_n", F.monotonically_increasing_id()).join(counts, F.col(INGESTED_DATE) == F.col("_day"))
    merged = numbered.repartition(sum(files.values()), INGESTED_DATE, F.col("_n") % F.col("_files"))
    staging, load = f"{table_root}/{_STAGING}/{uuid.uuid4().hex}", f"merged-{uuid.uuid4().hex[:12]}"
    merged.select(*rows.columns, F.lit(load).alias(LOAD_ID)).write.partitionBy(INGESTED_DATE, LOAD_ID).parquet(
        staging, compression=COMPRESSION)
    fs.mkdirs(f"{table_root}/{_MERGING}")
    for name in files:
        loads = fs.list_names(f"{table_root}/{name}")
        for old in loads:
            fs.mkdirs(f"{staging}/{name}/{old}")
        aside = f"{table_root}/{_MERGING}/{name}"
        if not fs.rename(f"{table_root}/{name}", aside):
            raise OSError(f"could not move {table_root}/{name}")
        if hook:
            hook("date_aside", table_root, name)
        if not fs.rename(f"{staging}/{name}", f"{table_root}/{name}"):
            raise OSError(f"could not move {staging}/{name}")
        for old in loads:
            if f"{table_root}/{name}/{old}" in _made:
                _made.add(f"{aside}/{old}")
                fs.remove_made(f"{aside}/{old}")
        _made.update(f"{table_root}/{name}/{new}" for new in [*loads, f"{LOAD_ID}={load}"])
    finish_merging(spark, table_root)
    return [folder for folder in fs.glob(f"{table_root}/{_MERGED}/*") if fs.list_names(folder)]


# --- versioned ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Version:
    """What a commit says of the table: its folders (the base, then changes by age), schema
    and key, the work that wrote it (-1 for untagged), all its rows and the changed ones."""

    number: int
    folders: list[str]
    schema: T.StructType
    tag: int
    key: str
    rows: int
    changed: int


@dataclass(frozen=True)
class Changes:
    """Rows that one upsert stored, and those of the same keys that they replaced."""

    after: DataFrame
    before: DataFrame | None


def versions(spark: SparkSession, table_root: str) -> Iterator[Version]:
    """All committed versions, the latest first."""
    fs = FileSystem(spark, table_root)
    for name in reversed(fs.list_names(f"{table_root}/{_COMMITS}")):
        record = json.loads("".join(fs.read_lines(f"{table_root}/{_COMMITS}/{name}")))
        yield Version(**record | {"number": int(name), "schema": T.StructType.fromJson(record["schema"])})


def current_version(spark: SparkSession, table_root: str, before_tag: int | None = None) -> Version | None:
    """The latest committed version, or None for a missing table.

    With ``before_tag``, the latest version whose tag is below it: the table as it was
    before the work carrying that tag.
    """
    return next((v for v in versions(spark, table_root) if before_tag is None or v.tag < before_tag), None)


def _read_folders(spark: SparkSession, table_root: str, folders: list[str], schema: T.StructType) -> DataFrame:
    paths = [f"{table_root}/{folder}" for folder in folders]
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def _folder() -> Column:
    """The folder of a row. Names begin with the number of their commit, so they sort by age."""
    return F.regexp_extract("_metadata.file_path", r"/(v\d{8}-[0-9a-f]+)/", 1)


def _replaced_keys(spark: SparkSession, table_root: str, version: Version, folders: list[str]) -> DataFrame | None:
    """Keys (``_k``) of which rows in ``folders`` (``_by``) replace or delete older ones; None if there are none."""
    parts: dict[str, list[str]] = {folder: [] for folder in folders}
    for path in FileSystem(spark, table_root).glob(f"{table_root}/v*/{REPLACES}=*"):
        folder, part = path.rsplit("/", 2)[1:]
        if folder in parts:
            parts[folder].append(part)
    # A folder that is not divided replaces all its keys.
    found = [f"{folder}/{REPLACES}=true" if names else folder
             for folder, names in parts.items() if not names or f"{REPLACES}=true" in names]
    if not found:
        return None
    rows = _read_folders(spark, table_root, found, T.StructType([version.schema[version.key]]))
    return rows.select(F.col(version.key).alias("_k"), _folder().alias("_by"))


def _read_changes(spark: SparkSession, table_root: str, version: Version) -> DataFrame:
    """The changed rows that no later change replaced, with ``_deleted`` and ``_replaces``."""
    schema = T.StructType([*version.schema.fields, T.StructField(DELETED, T.BooleanType())])
    rows = _read_folders(spark, table_root, version.folders[1:], schema).select(
        *version.schema.fieldNames(), F.coalesce(DELETED, F.lit(False)).alias(DELETED),
        (~F.contains("_metadata.file_path", F.lit(f"/{REPLACES}=false/"))).alias(REPLACES), _folder().alias(_FOLDER))
    later = _replaced_keys(spark, table_root, version, version.folders[2:])
    if later is not None:
        rows = rows.join(later, rows[version.key].eqNullSafe(later["_k"]) & (rows[_FOLDER] < later["_by"]), "left_anti")
    return rows.drop(_FOLDER)


def read_version(spark: SparkSession, table_root: str, version: Version, base_files: list[str] | None = None) -> DataFrame:
    """The table's rows at a version. The schema recorded in the commit is used, so no file
    footers are read to plan, and columns added later are NULL in older files.

    With ``base_files``, only these files of the base folder are read."""
    if base_files == []:
        base = spark.createDataFrame([], version.schema)
    else:
        names = [""] if base_files is None else base_files
        base = spark.read.schema(version.schema).parquet(*[f"{table_root}/{version.folders[0]}/{n}" for n in names])
    if len(version.folders) == 1:
        return base
    changes = _read_changes(spark, table_root, version)
    replaced = _replaced_keys(spark, table_root, version, version.folders[1:])
    if replaced is not None:
        base = base.join(replaced, base[version.key].eqNullSafe(replaced["_k"]), "left_anti")
    return base.unionByName(changes.where(~F.col(DELETED)).select(*base.columns))


def read_table(spark: SparkSession, table_root: str, before_tag: int | None = None) -> DataFrame | None:
    """The current version of a versioned table, or None if it was never written."""
    version = current_version(spark, table_root, before_tag)
    return None if version is None else read_version(spark, table_root, version)


def row_count(spark: SparkSession, table_root: str) -> int:
    """Rows of the current version, as its commit records them; 0 for a missing table."""
    version = current_version(spark, table_root)
    return version.rows if version else 0


def _write(df: DataFrame, table_root: str, hook, *metrics: Column) -> tuple[int, str, dict]:
    """Store ``df`` in a new folder that no commit names yet: its number, name and metrics."""
    commits = FileSystem(df.sparkSession, table_root).list_names(f"{table_root}/{_COMMITS}")
    number = int(commits[-1]) + 1 if commits else 1
    folder = f"v{number:08d}-{uuid.uuid4().hex[:12]}"
    _made.add(f"{table_root}/{folder}")
    obs = Observation(f"write-{uuid.uuid4().hex}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows"), *metrics).write
    if REPLACES in df.columns:
        writer = writer.partitionBy(REPLACES)
    writer.parquet(f"{table_root}/{folder}", compression=COMPRESSION)
    found = obs.get
    if hook:
        hook("version_written", table_root, None)
    return number, folder, found


def _commit(spark: SparkSession, table_root: str, version: Version) -> None:
    fs = FileSystem(spark, table_root)
    fs.mkdirs(f"{table_root}/{_COMMITS}")
    record = {f: getattr(version, f) for f in ("folders", "tag", "key", "rows", "changed")}
    text = json.dumps(record | {"schema": version.schema.jsonValue()})
    if not fs.create_once(f"{table_root}/{_COMMITS}/{version.number:08d}", text + "\n"):
        raise RuntimeError(f"another writer committed version {version.number} of {table_root}")


def write_version(df: DataFrame, table_root: str, hook=None, tag: int | None = None, key: str = "") -> int:
    """Replace the table whole with ``df``; returns the rows written.

    The new version is visible to readers only once its commit file exists. ``tag``
    (e.g. a stream batch id) is recorded with the commit.
    """
    number, folder, found = _write(df, table_root, hook)
    rows = int(found["rows"])
    _commit(df.sparkSession, table_root,
            Version(number, [folder], df.schema, -1 if tag is None else tag, key, rows, 0))
    return rows


def _with_new_columns(stored: T.StructType, source: DataFrame) -> T.StructType:
    """The schema of a table once it holds ``source``, which may bring new columns; older rows
    hold NULL there."""
    return T.StructType([*stored.fields, *[f for f in source.schema.fields if f.name not in stored.fieldNames()]])


def upsert_by_key(source: DataFrame, table_root: str, key: str, hook=None) -> int:
    """Upsert a large ``source`` (one row per key, NULL being a key); the rows then held.

    Only the source is written. Where it has every key of the table, it becomes the table,
    and nothing of the versions before is needed any more.
    """
    spark = source.sparkSession
    before = current_version(spark, table_root)
    if before is None:
        return write_version(source, table_root, hook, key=key)
    schema = _with_new_columns(before.schema, source)
    source = source.select(*schema.fieldNames())
    number, folder, found = _write(source, table_root, hook)
    written = int(found["rows"])
    new = spark.read.schema(source.schema).parquet(f"{table_root}/{folder}").select(F.col(key).alias("_k"))
    old = read_version(spark, table_root, before)
    kept = old.join(new, old[key].eqNullSafe(new["_k"]), "left_anti").count()
    folders, changed = ([*before.folders, folder], before.changed + written) if kept else ([folder], 0)
    _commit(spark, table_root, Version(number, folders, schema, -1, key, kept + written, changed))
    return kept + written


def rows_of(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose key is among ``keys`` (column ``key``), NULL being a key."""
    return table.join(keys.select(F.col(key).alias("_k")), table[key].eqNullSafe(F.col("_k")), "left_semi")


def find_rows(spark: SparkSession, table_root: str, version: Version, keys: DataFrame, column: str) -> DataFrame:
    """The rows of a version whose ``column`` is among ``keys`` (same column name), NULL being a value.

    Most rows that arrive are new, so few of their keys are in the table. In a large one these are
    found by that column alone, and then only they are compared with whole rows."""
    if version.rows > MANY_ROWS:
        held = _read_folders(spark, table_root, version.folders, T.StructType([version.schema[column]]))
        keys = store_once(rows_of(keys.select(column), held, column).distinct(), "keys")
    return rows_of(read_version(spark, table_root, version), keys, column)


def append_changes(source: DataFrame, table_root: str, key: str, hook=None, tag: int | None = None,
                   wins: Callable[[str], Column] | None = None, keys: DataFrame | None = None,
                   replaced: DataFrame | None = None,
                   merge: Callable[[str], dict[str, Column]] | None = None) -> Changes:
    """Upsert a small ``source`` (one row per key, NULL being a key); what changed.

    Only the source is written, each row with the one it replaces. ``wins`` gives the condition,
    on the name of the struct with the stored row, under which a row replaces that one; others
    are left out. ``merge`` gives columns that the row takes from itself and that struct, which is NULL
    for a new key. A missing table is created. With ``tag``, the upsert applies to the version
    before any work of that tag, so that work done again after a failure replaces its first attempt.
    Whoever has the keys of ``source`` or the stored rows that it replaces at less cost than by
    computing ``source`` twice gives them as ``keys`` or ``replaced``.
    """
    spark = source.sparkSession
    before = current_version(spark, table_root, tag)
    if before is None:
        write_version(source, table_root, hook, tag, key)
        return Changes(read_table(spark, table_root), None)
    known, schema = before.schema.fieldNames(), _with_new_columns(before.schema, source)
    if replaced is None:
        replaced = find_rows(spark, table_root, before, source if keys is None else keys, key)
    old = replaced.select(F.col(key).alias("_k"), F.struct(*known).alias(BEFORE))
    rows = source.join(old, source[key].eqNullSafe(old["_k"]), "left").select(*schema.fieldNames(), BEFORE)
    if wins:
        rows = rows.where(F.col(BEFORE).isNull() | wins(BEFORE))
    if merge:
        rows = rows.withColumns(merge(BEFORE))
    return _commit_changes(rows, table_root, before, schema, key, hook, tag)


def delete_keys(keys: DataFrame, table_root: str, key: str, hook=None) -> Changes | None:
    """Delete the rows of the given keys (column ``key``, NULL being a key); what they were."""
    spark = keys.sparkSession
    before = current_version(spark, table_root)
    if before is None:
        return None
    stored = read_version(spark, table_root, before)
    gone = stored.join(keys.select(F.col(key).alias("_k")), stored[key].eqNullSafe(F.col("_k")), "left_semi")
    rows = gone.select(key, *[F.lit(None).cast(f.dataType).alias(f.name) for f in before.schema if f.name != key],
                       F.struct(*before.schema.fieldNames()).alias(BEFORE), F.lit(True).alias(DELETED))
    return _commit_changes(rows, table_root, before, before.schema, key, hook, None)


def _commit_changes(rows: DataFrame, table_root: str, before: Version, schema: T.StructType, key: str, hook,
                    tag: int | None) -> Changes:
    spark = rows.sparkSession
    deletes = DELETED in rows.columns
    inserted = F.count_if(F.col(BEFORE).isNull()).alias("inserted")
    number, folder, found = _write(rows.withColumn(REPLACES, F.col(BEFORE).isNotNull()), table_root, hook, inserted)
    written = int(found["rows"])
    _commit(spark, table_root, Version(
        number, [*before.folders, folder], schema, -1 if tag is None else tag, key,
        before.rows + (-written if deletes else int(found["inserted"])), before.changed + written))
    after = _read_folders(spark, table_root, [folder], schema)
    replacing = f"{folder}/{REPLACES}=true"
    if FileSystem(spark, table_root).exists(f"{table_root}/{replacing}"):
        former = _read_folders(spark, table_root, [replacing], rows.select(BEFORE).schema).select(f"{BEFORE}.*")
    else:
        former = after.select(*before.schema.fieldNames()).limit(0)
    return Changes(after.limit(0) if deletes else after, former)


def compact(spark: SparkSession, table_root: str, hook=None) -> None:
    """Rewrite a table with changes as one folder of the same rows, for faster reads."""
    version = current_version(spark, table_root)
    if version and len(version.folders) > 1:
        write_version(read_version(spark, table_root, version), table_root, hook, version.tag, version.key)


def tidy(spark: SparkSession, table_root: str, most: int = MAX_CHANGES) -> None:
    """Fold the changes once there are more than ``most`` folders of them: into one folder of
    changes, or into a new base when they have grown to a quarter of the table. So each row is
    rewritten a few times in all, however many small upserts there are."""
    version = current_version(spark, table_root)
    if version is None or len(version.folders) - 1 <= most:
        return
    if 4 * version.changed >= version.rows:
        compact(spark, table_root)
        return
    number, folder, found = _write(_read_changes(spark, table_root, version), table_root, None)
    _commit(spark, table_root, replace(version, number=number, folders=[version.folders[0], folder],
                                       changed=int(found["rows"])))


@dataclass(frozen=True)
class Found:
    """Rows of a lookup, the data files that it reads, and how many the table has."""

    rows: DataFrame
    files_read: int
    files: int


def sort_by_key(spark: SparkSession, table_root: str, files: int = 16, file_bytes: int = 128 << 20) -> None:
    """Rewrite a table so that each of its data files holds a range of keys of its own, for
    :func:`find_keys`: ``files`` of them, or more where they would exceed ``file_bytes``.

    The ranges are stored beside the table, in one small row per file."""
    version = current_version(spark, table_root)
    fs = FileSystem(spark, table_root)
    size = sum(fs.size_and_files(f"{table_root}/{folder}")[0] for folder in version.folders)
    rows = read_version(spark, table_root, version).repartitionByRange(max(files, -(-size // file_bytes)), version.key)
    write_version(rows.sortWithinPartitions(version.key), table_root, tag=version.tag, key=version.key)
    folder = current_version(spark, table_root).folders[0]
    stored = spark.read.schema(version.schema).parquet(f"{table_root}/{folder}")
    stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min(version.key).alias("low"), F.max(version.key).alias("high")).write.parquet(f"{table_root}/{_RANGES}/{folder}")


def find_keys(spark: SparkSession, table_root: str, keys: list[str]) -> Found:
    """The rows of a few keys. NULL finds nothing, and a key given twice is found once.

    After :func:`sort_by_key`, only those files are read whose range holds one of the keys, and
    the files of later changes, which are few. Without it, all are."""
    version = current_version(spark, table_root)
    keys = sorted({k for k in keys if k is not None})
    fs = FileSystem(spark, table_root)
    counts = [fs.size_and_files(f"{table_root}/{folder}")[1] for folder in version.folders]
    base_files, read = None, counts[0]
    ranges = f"{table_root}/{_RANGES}/{version.folders[0]}"
    if fs.exists(f"{ranges}/_SUCCESS"):
        wanted = F.exists(F.lit(keys).cast("array<string>"), lambda k: k.between(F.col("low"), F.col("high")))
        base_files = [r["file"] for r in spark.read.parquet(ranges).where(wanted).collect()]
        read = len(base_files)
    rows = read_version(spark, table_root, version, base_files).where(F.col(version.key).isin(keys))
    return Found(rows, read + sum(counts[1:]), sum(counts))


def unneeded_folders(spark: SparkSession, table_root: str) -> list[str]:
    """Paths of the folders that the current version doesn't read."""
    version = current_version(spark, table_root)
    if version is None:
        return []
    names = FileSystem(spark, table_root).list_names(table_root)
    return [f"{table_root}/{n}" for n in names if not n.startswith("_") and n not in version.folders]


def remove_unneeded(spark: SparkSession, table_root: str) -> list[str]:
    """Remove the folders that the current version doesn't read, if this process wrote them.
    Returns those of other runs, which are the operator's to remove."""
    fs = FileSystem(spark, table_root)
    return [folder for folder in unneeded_folders(spark, table_root) if not fs.remove_made(folder)]


def version_report(spark: SparkSession, table_root: str) -> list[tuple[int, int, int, bool]]:
    """(version, rows held, bytes written, whether the table still reads them) of all versions."""
    fs, current = FileSystem(spark, table_root), current_version(spark, table_root)
    return [(v.number, v.rows, fs.size_and_files(f"{table_root}/{v.folders[-1]}")[0], v.folders[-1] in current.folders)
            for v in reversed(list(versions(spark, table_root)))]
