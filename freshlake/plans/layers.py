"""The layer jobs: raw landing files → bronze → silver → gold.

A *lake* is a root folder holding ``bronze/``, ``silver/`` and ``gold/`` tables and a
``_runs/`` log. A *landing* folder holds one sub-folder per load date (``yyyy-MM-dd``)
with that day's feed files, named ``<feed>_<business date>_s<shard>.<csv|json>``.

Every job is restartable. A run has an id; bronze loads are recorded by their own
folders (see :mod:`freshlake.sources.tables`) and silver and gold stages by markers in
the run log, so calling a stopped run again with the same id skips what finished and
redoes only what did not. Silver upserts and gold overwrites are idempotent, so a stage
that finished its write but not its marker is simply written again with equal content.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlake.functions.expressions import file_name
from freshlake.operators import cleansing
from freshlake.operators.dedupe import latest_row_per_key
from freshlake.plans import deltas
from freshlake.plans.reports import unsorted_gold_reports
from freshlake.session import ensure_utc, in_parallel
from freshlake.sources import tables
from freshlake.sources.feeds import check_headers, feed_pattern, new_columns, read_feed, stamp_lineage
from freshlake.sources.tables import Changes
from freshlake.specs import (CUSTOMERS, DELIVERIES, FEEDS, GOLD_TABLES, INGESTED_DATE, ORDER_ITEMS,
                             ORDERS, SILVER_ORDER, SOURCE_FILE, FeedSpec)

Hook = Callable[[str, str, object], None]
_CLEAN = {"customers": cleansing.clean_customers, "order_items": cleansing.clean_order_items,
          "delivery_logs": cleansing.clean_deliveries}


@dataclass(frozen=True)
class Lake:
    """Folder layout of the three layers under one root."""

    root: str

    def bronze(self, spec: FeedSpec) -> str:
        return f"{self.root}/bronze/{spec.bronze_table}"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def stored_feed(self, spark: SparkSession, spec: FeedSpec) -> FeedSpec:
        """The feed with the columns that its bronze table has gained (:func:`adopt_new_columns`)."""
        return spec.with_columns(tables.added_columns(spark, self.bronze(spec)))

    def run_marker(self, run_id: str, stage: str) -> str:
        return f"{self.root}/_runs/{run_id}/{stage}"


class RunLog:
    """Which stages of one run have finished."""

    def __init__(self, spark: SparkSession, lake: Lake, run_id: str):
        self.lake, self.run_id = lake, run_id
        self.fs = tables.FileSystem(spark, lake.root)

    def done(self, stage: str) -> bool:
        return self.fs.exists(self.lake.run_marker(self.run_id, stage))

    def mark(self, stage: str) -> None:
        self.fs.mkdirs(f"{self.lake.root}/_runs/{self.run_id}")
        self.fs.create_once(self.lake.run_marker(self.run_id, stage), dt.datetime.now().isoformat())


def new_run_id() -> str:
    return dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def landing_dates(spark: SparkSession, landing_root: str) -> list[dt.date]:
    """Load dates present in a landing folder, ascending.

    A folder that is named otherwise is an error, since its files would not be loaded;
    names beginning with ``_`` or ``.`` are working folders."""
    names = tables.FileSystem(spark, landing_root).list_names(landing_root)
    out, odd = [], []
    for name in names:
        if name.startswith(("_", ".")):
            continue
        try:
            out.append(dt.date.fromisoformat(name))
        except ValueError:
            odd.append(name)
    if odd:
        raise ValueError(f"no load date (yyyy-MM-dd) in {landing_root}: {', '.join(sorted(odd))}")
    return sorted(out)


# --- bronze ----------------------------------------------------------------------------

def load_bronze(spark: SparkSession, landing_root: str, lake: Lake, load_date: dt.date,
                run_id: str, hook: Hook | None = None) -> list[tuple[str, dt.date, int]]:
    """Append one load date's files of every feed to bronze; rows appended per table.

    Each file is read under its feed's declared schema and stamped with the load date
    and its own URI. A load this run already committed is skipped and reported as is.
    """
    fs = tables.FileSystem(spark, landing_root)

    def load(spec: FeedSpec, files: list[str]):
        def run():
            root = lake.bronze(spec)
            if tables.is_loaded(spark, root, load_date, run_id):
                rows = spark.read.parquet(tables.load_folder(root, load_date, run_id)).count()
            else:
                batch = stamp_lineage(read_feed(spark, files, lake.stored_feed(spark, spec)), load_date)
                rows = tables.append_partition(batch, root, load_date, run_id, hook)
            if hook:
                hook("bronze_loaded", spec.bronze_table, load_date)
            return spec.bronze_table, load_date, rows
        return run

    tasks = []
    for spec in FEEDS:
        files = fs.glob(f"{landing_root}/{load_date.isoformat()}/{feed_pattern(spec)}")
        if files:
            tasks.append(load(spec, files))
    return in_parallel(tasks)


def load_checked_bronze(spark: SparkSession, landing_root: str, lake: Lake, load_dates: list[dt.date], run_id: str,
                        hook: Hook | None = None) -> list[tuple[str, dt.date, str, bool, int]]:
    """:func:`load_bronze_dates`, but only of CSV files whose header names the declared columns.

    Others are moved, unchanged, to ``_refused`` in the landing folder, each with a file beside it
    that gives the reason. Returns (table, load date, file, accepted, rows) per CSV file.
    """
    fs = tables.FileSystem(spark, landing_root)
    found = []
    for spec in FEEDS:
        files = [f for day in load_dates for f in fs.glob(f"{landing_root}/{day.isoformat()}/{feed_pattern(spec)}")]
        if not files or spec.file_format != "csv":
            continue
        gained = tables.added_columns(spark, lake.bronze(spec))
        for row in check_headers(spark, files, spec.with_columns(gained), len(gained)).collect():
            day, name = row[SOURCE_FILE].rsplit("/", 2)[1:]
            found.append((spec.bronze_table, dt.date.fromisoformat(day), row["file_name"], row["accepted"], row["rows"]))
            if not row["accepted"]:
                aside = f"{landing_root}/_refused/{day}"
                fs.mkdirs(aside)
                fs.create_once(f"{aside}/{name}.reason",
                               f"expected: {','.join(spec.feed_columns)}\nfound: {row['header']}\n")
                if not fs.rename(f"{landing_root}/{day}/{name}", f"{aside}/{name}"):
                    raise OSError(f"could not set aside {name}")
    load_bronze_dates(spark, landing_root, lake, load_dates, run_id, hook)
    return found


def adopt_new_columns(spark: SparkSession, landing_root: str, lake: Lake, load_dates: list[dt.date]) -> dict[str, list[str]]:
    """Let bronze tables gain the columns that CSV files of these load dates have after the known
    ones, as strings; the new names per table.

    Call it before these dates are loaded. From then on files may come with or without the columns,
    also on one date, and silver gains them with its next upsert. Rows stored before hold NULL there.
    """
    fs = tables.FileSystem(spark, landing_root)
    found = {}
    for spec in FEEDS:
        files = [f for day in load_dates for f in fs.glob(f"{landing_root}/{day.isoformat()}/{feed_pattern(spec)}")]
        if files and spec.file_format == "csv":
            names = new_columns(spark, files, lake.stored_feed(spark, spec))
            if names:
                tables.add_columns(spark, lake.bronze(spec), names)
                found[spec.bronze_table] = names
    return found


def load_bronze_dates(spark: SparkSession, landing_root: str, lake: Lake, load_dates: list[dt.date],
                      run_id: str, hook: Hook | None = None) -> None:
    """Append many load dates to bronze with one Spark write per feed.

    The load date of each row is the name of its file's landing folder. Dates this run
    already committed are left out, so a resumed run loads each date exactly once.
    """
    fs = tables.FileSystem(spark, landing_root)
    for spec in FEEDS:
        root = lake.bronze(spec)
        pending, files = [], []
        for day in load_dates:
            found = fs.glob(f"{landing_root}/{day.isoformat()}/{feed_pattern(spec)}")
            if found and not tables.is_loaded(spark, root, day, run_id):
                pending.append(day)
                files += found
        if not pending:
            continue
        feed = lake.stored_feed(spark, spec)
        rows = read_feed(spark, files, feed)
        day_of_file = F.to_date(F.regexp_extract(F.col(SOURCE_FILE), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$", 1))
        stamped = rows.select(*feed.feed_columns, day_of_file.alias(INGESTED_DATE), SOURCE_FILE)
        tables.append_partitions(stamped, root, pending, run_id, hook)


def read_bronze(spark: SparkSession, lake: Lake, spec: FeedSpec) -> DataFrame:
    return tables.read_partitioned(spark, lake.bronze(spec), lake.stored_feed(spark, spec).schema)


def empty_bronze(spark: SparkSession, spec: FeedSpec) -> DataFrame:
    """A bronze-shaped table with no rows."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
    return spark.createDataFrame([], f"{schema}, {INGESTED_DATE} date, {SOURCE_FILE} string")


def bronze_batch(spark: SparkSession, lake: Lake, spec: FeedSpec, load_date: dt.date,
                 run_id: str) -> DataFrame | None:
    """The rows of one committed load, with lineage; None if it has no files."""
    root = lake.bronze(spec)
    folder = tables.load_folder(root, load_date, run_id)
    if not tables.FileSystem(spark, folder).exists(folder):
        return None
    return tables.read_partitioned(spark, root, lake.stored_feed(spark, spec).schema, folder)


# --- silver ----------------------------------------------------------------------------

def refresh_silver(spark: SparkSession, lake: Lake, run_id: str | None = None,
                   hook: Hook | None = None,
                   bronze: dict[str, DataFrame] | None = None) -> list[tuple[str, int]]:
    """Clean all of bronze and upsert the four silver tables; rows stored per table.

    Items are stored before orders, whose totals are computed from the stored items;
    customers and deliveries are written alongside.
    ``bronze`` (keyed by bronze table name) replaces the lake's bronze tables as input.
    """
    ensure_utc(spark)
    log = RunLog(spark, lake, run_id) if run_id else None

    def store(spec: FeedSpec) -> tuple[str, int]:
        stage = f"silver_{spec.silver_table}"
        root = lake.silver(spec.silver_table)
        if log and log.done(stage):
            return spec.silver_table, tables.row_count(spark, root)
        rows_in = bronze[spec.bronze_table] if bronze else read_bronze(spark, lake, spec)
        if spec is CUSTOMERS:
            cleaned = cleansing.clean_customers(rows_in)
        elif spec is ORDER_ITEMS:
            cleaned = cleansing.clean_order_items(rows_in)
        elif spec is ORDERS:
            stored_items = tables.read_table(spark, lake.silver(ORDER_ITEMS.silver_table))
            cleaned = cleansing.clean_orders(rows_in, cleansing.order_totals(stored_items))
        else:
            cleaned = cleansing.clean_deliveries(rows_in)
        rows = tables.upsert_by_key(cleaned, root, spec.key, hook)
        if log:
            log.mark(stage)
        if hook:
            hook("silver_stored", spec.silver_table, None)
        return spec.silver_table, rows

    customers, deliveries, (items, orders) = in_parallel([
        lambda: store(CUSTOMERS),
        lambda: store(DELIVERIES),
        lambda: (store(ORDER_ITEMS), store(ORDERS)),
    ])
    return [customers, items, orders, deliveries]


def read_silver(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {spec.silver_table: tables.read_table(spark, lake.silver(spec.silver_table))
            for spec in SILVER_ORDER}


def _newer(stored: str) -> Column:
    """Whether a row wins over the stored version of its key.

    The stored row is the winner of all earlier loads and keeps its lineage, and every
    new row is from a later load date, so comparing (file name, load date, file URI)
    with the stored row gives the same winner as choosing over all rows again.
    """
    new = F.struct(file_name(SOURCE_FILE), F.col(INGESTED_DATE), F.col(SOURCE_FILE))
    file = F.col(f"{stored}.{SOURCE_FILE}")
    return new >= F.struct(file_name(file), F.col(f"{stored}.{INGESTED_DATE}"), file)


def upsert_silver_increment(spark: SparkSession, lake: Lake, batches: dict[str, DataFrame],
                            hook: Hook | None = None) -> tuple[dict[str, Changes], DataFrame | None]:
    """Upsert into silver only the keys present in one load's rows.

    ``batches`` maps bronze table names to that load's rows. Orders whose lines were
    added, corrected or moved get their totals recomputed from stored silver items, even
    when the order itself arrived on an earlier date. Returns what changed per silver table, and
    the lines that the touched orders now have, cached for the reports.
    """
    ensure_utc(spark)
    batches = dict(batches)
    for spec in FEEDS:
        if spec.bronze_table not in batches and tables.current_version(spark, lake.silver(spec.silver_table)) is None:
            batches[spec.bronze_table] = empty_bronze(spark, spec)

    def upsert(spec: FeedSpec, clean) -> Changes | None:
        batch = batches.get(spec.bronze_table)
        if batch is None:
            return None
        return tables.append_changes(clean(batch), lake.silver(spec.silver_table), spec.key, hook, wins=_newer, keys=batch)

    def items_then_orders() -> tuple[Changes | None, Changes | None, DataFrame | None]:
        items = upsert(ORDER_ITEMS, cleansing.clean_order_items)
        raw_orders = batches.get(ORDERS.bronze_table)
        ids = deltas.touched_order_ids(raw_orders, items)
        if ids is None:
            return None, None, None
        ids = ids.persist()
        lines = deltas.lines_of_orders(
            tables.read_table(spark, lake.silver(ORDER_ITEMS.silver_table)), ids).persist()
        stored = tables.read_table(spark, lake.silver(ORDERS.silver_table))
        former = None if stored is None else tables.rows_of(stored, ids, ORDERS.key).persist()
        changed = _touched_orders(former, raw_orders, lines)
        orders = tables.append_changes(changed, lake.silver(ORDERS.silver_table), ORDERS.key, hook, replaced=former)
        for used in (ids, former):
            if used is not None:
                used.unpersist()
        return items, orders, lines

    customers, deliveries, (items, orders, lines) = in_parallel([
        lambda: upsert(CUSTOMERS, cleansing.clean_customers),
        lambda: upsert(DELIVERIES, cleansing.clean_deliveries), items_then_orders])
    found = {"customers": customers, "order_items": items, "orders": orders, "delivery_logs": deliveries}
    return {name: changes for name, changes in found.items() if changes is not None}, lines


def _touched_orders(former: DataFrame | None, raw_orders: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Silver rows of the touched orders: the latest of their ``former`` rows and the new
    versions, with totals from their ``lines``."""
    versions = [] if raw_orders is None else [cleansing.parse_orders(latest_row_per_key(raw_orders, ORDERS.key))]
    if former is not None:
        versions.append(former.drop("order_total", "total_discount"))
    latest = latest_row_per_key(reduce(partial(DataFrame.unionByName, allowMissingColumns=True), versions), ORDERS.key)
    return cleansing.attach_totals(latest, cleansing.order_totals(lines))


def tidy_silver(spark: SparkSession, lake: Lake) -> None:
    """Fold the changes of the silver tables, which each load adds to, where there are many."""
    for spec in SILVER_ORDER:
        tables.tidy(spark, lake.silver(spec.silver_table))


# --- gold ------------------------------------------------------------------------------

def refresh_gold(spark: SparkSession, lake: Lake, run_id: str | None = None,
                 hook: Hook | None = None) -> list[tuple[str, int]]:
    """Recompute the four gold reports from stored silver and replace each whole; the
    four writes run side by side."""
    ensure_utc(spark)
    log = RunLog(spark, lake, run_id) if run_id else None
    reports = unsorted_gold_reports(read_silver(spark, lake))

    def write(name: str):
        def run():
            stage = f"gold_{name}"
            root = lake.gold(name)
            if log and log.done(stage):
                return name, tables.row_count(spark, root)
            rows = tables.write_version(reports[name], root, hook)
            if log:
                log.mark(stage)
            return name, rows
        return run

    return in_parallel([write(name) for name in GOLD_TABLES])


def update_gold(spark: SparkSession, lake: Lake, touched: dict[str, Changes], lines: DataFrame | None,
                hook: Hook | None = None, silver: dict[str, DataFrame] | None = None) -> None:
    """Bring the gold reports up to date with the silver rows that one load changed. ``silver`` is
    silver as that load left it, by default as it stands."""
    silver = silver or read_silver(spark, lake)
    if "orders" in touched and lines is not None:
        touched = deltas.with_product_lines(touched, lines)
    in_parallel([
        *[partial(deltas.apply_deltas, spark, lake.gold(name), name, touched, None, lambda: silver, hook)
          for name in deltas.REPORTS],
        partial(deltas.refresh_customers, spark, lake.gold(deltas.CUSTOMER_SUMMARY), touched, silver["orders"],
                silver["customers"], None, hook)])
    tables.tidy(spark, lake.gold(deltas.CUSTOMER_SUMMARY))


def read_gold(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {name: deltas.published(tables.read_table(spark, lake.gold(name))) for name in GOLD_TABLES}


# --- whole run -------------------------------------------------------------------------

def stored_row_counts(spark: SparkSession, lake: Lake) -> list[tuple[str, str, int]]:
    """(layer, table, rows) for all twelve stored tables."""
    out = [("bronze", spec.bronze_table, read_bronze(spark, lake, spec).count()) for spec in FEEDS]
    out += [("silver", s.silver_table, tables.row_count(spark, lake.silver(s.silver_table))) for s in SILVER_ORDER]
    out += [("gold", name, tables.row_count(spark, lake.gold(name))) for name in GOLD_TABLES]
    return out


def run_all_layers(spark: SparkSession, landing_root: str, lake: Lake, run_id: str | None = None,
                   hook: Hook | None = None) -> str:
    """Ingest every landing folder to bronze, upsert silver, overwrite gold.

    Returns the run id. Calling again with the id of a stopped run resumes it; a call
    with a new id appends the files to bronze again (silver and gold stay the same,
    since the copies carry the same load dates and files).
    """
    run_id = run_id or new_run_id()
    log = RunLog(spark, lake, run_id)
    if not log.done("bronze"):
        load_bronze_dates(spark, landing_root, lake, landing_dates(spark, landing_root), run_id, hook)
        log.mark("bronze")
    refresh_silver(spark, lake, run_id, hook)
    refresh_gold(spark, lake, run_id, hook)
    log.mark("finished")
    return run_id


def incremental_daily_load(spark: SparkSession, landing_root: str, lake: Lake, load_date: dt.date,
                           run_id: str | None = None, hook: Hook | None = None) -> list[tuple[str, int]]:
    """Process one load date: append it, upsert the silver keys it touches, and update gold by
    what changed in silver, so that a load costs what its own rows cost.

    Returns rows stored per silver table afterwards.
    """
    return [(table, rows) for _, table, rows in
            incremental_daily_loads(spark, landing_root, lake, [load_date], run_id, hook)]


def incremental_daily_loads(spark: SparkSession, landing_root: str, lake: Lake, load_dates: list[dt.date],
                            run_id: str | None = None, hook: Hook | None = None) -> list[tuple[dt.date, str, int]]:
    """Process load dates one after the other, as when catching up: (load date, table, rows stored)
    per silver table.

    Every layer takes the dates in order, and each on its own. But a layer goes on with the next
    date while the layer above still works on this one, since small loads leave a cluster idle for
    most of their time. Gold sees silver as its date left it. If a call stops part-way,
    :func:`refresh_gold` makes up for changes that gold may have missed.
    """
    run_id = run_id or new_run_id()
    found, updates = [], []

    def update(touched: dict[str, Changes], lines: DataFrame | None, silver: dict[str, DataFrame]) -> None:
        update_gold(spark, lake, touched, lines, hook, silver)
        if lines is not None:
            lines.unpersist()

    with ThreadPoolExecutor(1) as bronze, ThreadPoolExecutor(1) as gold:
        appends = [bronze.submit(load_bronze, spark, landing_root, lake, day, run_id, hook) for day in load_dates]
        try:
            for day, appended in zip(load_dates, appends, strict=True):
                appended.result()
                batches = {spec.bronze_table: bronze_batch(spark, lake, spec, day, run_id) for spec in FEEDS}
                touched, lines = upsert_silver_increment(
                    spark, lake, {name: rows for name, rows in batches.items() if rows is not None}, hook)
                if updates:
                    updates[-1].result()  # gold is one date behind at most
                updates.append(gold.submit(update, touched, lines, read_silver(spark, lake)))
                found += [(day, s.silver_table, tables.row_count(spark, lake.silver(s.silver_table))) for s in SILVER_ORDER]
                tidy_silver(spark, lake)
            for done in updates[-1:]:
                done.result()
        finally:
            for append in appends:
                append.cancel()
    return found


# --- taking data out -------------------------------------------------------------------

def import_bronze(spark: SparkSession, lake: Lake, raw: dict[str, DataFrame], run_id: str) -> None:
    """Store raw tables that already carry lineage (keyed by bronze table name) as bronze."""
    for spec in FEEDS:
        rows = raw[spec.bronze_table]
        days = [r[0] for r in rows.select(INGESTED_DATE).distinct().collect()]
        tables.append_partitions(rows, lake.bronze(spec), sorted(days), run_id)


def withdraw_load_date(spark: SparkSession, lake: Lake, load_date: dt.date) -> list[tuple[str, int, int, int]]:
    """Take a faulty load date out of bronze, and bring silver and gold to the state they would
    have without it: (table, keys removed, keys reverted, rows left) per silver table.

    Only stored rows that came from that load can change, and orders whose lines did. These keys
    alone are looked up in the remaining bronze rows. A repeated call changes nothing.
    """
    ensure_utc(spark)
    for spec in FEEDS:
        tables.withdraw_date(spark, lake.bronze(spec), load_date)
    found = {}
    line_orders = None
    for spec in SILVER_ORDER:  # items come before orders, whose totals they make
        root = lake.silver(spec.silver_table)
        stored = tables.read_table(spark, root)
        lost = stored.where(F.col(INGESTED_DATE) == F.lit(load_date)).select(spec.key).checkpoint()
        keys = lost if spec is not ORDERS else lost.union(line_orders).distinct()
        rest = tables.rows_of(read_bronze(spark, lake, spec), keys, spec.key)
        if spec is ORDERS:
            items = tables.read_table(spark, lake.silver(ORDER_ITEMS.silver_table))
            restored = cleansing.clean_orders(rest, cleansing.order_totals(deltas.lines_of_orders(items, keys)))
        else:
            restored = _CLEAN[spec.silver_table](rest)
        upserted = tables.append_changes(restored, root, spec.key, keys=keys)
        back = upserted.after.select(F.col(spec.key).alias("_b"))
        gone = lost.join(back, lost[spec.key].eqNullSafe(back["_b"]), "left_anti")
        before = tables.row_count(spark, root)
        deleted = tables.delete_keys(gone, root, spec.key)
        removed = before - tables.row_count(spark, root)
        found[spec.silver_table] = (spec.silver_table, removed, lost.count() - removed, before - removed)
        if spec is ORDER_ITEMS:
            sides = (upserted.after, upserted.before, deleted.before)
            line_orders = reduce(DataFrame.union, [s.select("order_id") for s in sides]).distinct()
    refresh_gold(spark, lake)
    return list(found.values())


def erase_customers(spark: SparkSession, lake: Lake, customer_ids: DataFrame) -> tuple[list[tuple[str, str, int, int]], list[str]]:
    """Erase the personal data of some customers (column ``customer_id``) from all layers.

    Their profiles disappear, and their orders become those of guests, so revenue by day and city
    stays. Spaces around an id don't matter. The tables are rewritten, and their older versions
    removed, as far as this process wrote them. Returns (layer, table, rows affected, rows left)
    and the folders of other runs that still hold the data, which the operator has to remove.
    """
    ensure_utc(spark)
    asked = customer_ids.select(F.trim("customer_id").alias("_c")).where("_c <> ''").distinct().checkpoint()
    found, left = [], []

    def erased(rows: DataFrame, profiles: bool) -> tuple[DataFrame, int, int]:
        """The rows without the customers, how many that affects, and how many remain."""
        theirs = F.trim("customer_id") == F.col("_c")
        affected, total = rows.join(asked, theirs, "left_semi").count(), rows.count()
        if profiles:
            return rows.join(asked, theirs, "left_anti"), affected, total - affected
        named = rows.join(asked, theirs, "left")
        return named.withColumn("customer_id", F.when(F.col("_c").isNull(), F.col("customer_id"))).select(
            *rows.columns), affected, total

    for spec in (CUSTOMERS, ORDERS):
        root = lake.bronze(spec)
        tables.restore_replaced(spark, root)
        stored = tables.read_partitioned(spark, root, lake.stored_feed(spark, spec).schema, load_id=True)
        rows, affected, rest = erased(stored, spec is CUSTOMERS)
        if affected:
            left += tables.rewrite_partitions(rows, root)
        found.append(("bronze", spec.bronze_table, affected, rest))
    for layer, name, root, key in (
            ("silver", CUSTOMERS.silver_table, lake.silver(CUSTOMERS.silver_table), CUSTOMERS.key),
            ("silver", ORDERS.silver_table, lake.silver(ORDERS.silver_table), ORDERS.key),
            ("gold", deltas.CUSTOMER_SUMMARY, lake.gold(deltas.CUSTOMER_SUMMARY), CUSTOMERS.key)):
        stored = tables.read_table(spark, root)
        if stored is None:  # not built yet
            continue
        rows, affected, rest = erased(stored, name != ORDERS.silver_table)
        if affected:
            tables.write_version(rows, root, key=key)
        left += tables.remove_unneeded(spark, root)
        found.append((layer, name, affected, rest))
    return found, left


def silver_versions(spark: SparkSession, lake: Lake) -> list[tuple[str, int, int, int, bool]]:
    """(table, version, rows, bytes, needed) of every stored version of the silver tables."""
    return [(spec.silver_table, *row) for spec in SILVER_ORDER
            for row in tables.version_report(spark, lake.silver(spec.silver_table))]


def _bronze_rows(spark: SparkSession, lake: Lake, spec: FeedSpec) -> int:
    return read_bronze(spark, lake, spec).count()


def maintain_stored_tables(spark: SparkSession, lake: Lake) -> tuple[list[tuple[str, str, int, int, int, int, int]], list[str]]:
    """Merge the small files of bronze within each load date, and remove silver files that the
    tables no longer read. No row changes, and a second call changes no file.

    Returns (layer, table, rows, files before and after, bytes before and after), and the folders
    with replaced files of other runs, which the operator may remove.
    """
    found, left = [], []

    def measured(layer: str, name: str, pattern: str, work: Callable[[], list[str]], rows: Callable[[], int]) -> None:
        fs = tables.FileSystem(spark, lake.root)
        before = fs.file_sizes(pattern)
        left.extend(work())
        after = fs.file_sizes(pattern)
        found.append((layer, name, rows(), len(before), len(after), sum(before.values()), sum(after.values())))

    for spec in FEEDS:
        root = lake.bronze(spec)
        tables.finish_merging(spark, root)
        measured("bronze", spec.bronze_table, f"{root}/{INGESTED_DATE}=*/*/part-*",
                 partial(tables.merge_small_files, spark, root, lake.stored_feed(spark, spec).schema),
                 partial(_bronze_rows, spark, lake, spec))
    for spec in SILVER_ORDER:
        root = lake.silver(spec.silver_table)
        measured("silver", spec.silver_table, f"{root}/v*/{tables.DATA_FILES}",
                 partial(tables.remove_unneeded, spark, root), partial(tables.row_count, spark, root))
    return found, left
