"""Keep one row per key: the latest version of each record.

Feeds deliver a record again when it is corrected (in a later business file) and when a
whole file is reloaded (same file, later load date). The surviving version is the one
from the greatest business file, then the latest ``_ingested_date``. Files are compared
by name (``orders_<business date>_s<shard>.csv`` sorts by business date), then by full
URI, so where a file was landed (a folder per load date, say) does not decide. Any
remaining tie is broken on the other columns, so the result is deterministic and
independent of input order. All NULL keys form one group.

The choice is an aggregate, ``max(struct(order..., row...))`` per key, not a window: Spark
combines it map-side before the shuffle, so a key delivered millions of times (or the
NULL key) costs one row per map task, never a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlake.functions.expressions import file_name
from freshlake.specs import INGESTED_DATE, SOURCE_FILE

_WINNER = "__winner"


def newer_than(stored: str, columns: Sequence[str]) -> Column:
    """Whether a row wins over another version of its key, which is the struct ``stored``, by the
    order of :func:`latest_row_per_key`. Equal rows don't."""
    rest = [c for c in columns if c not in (INGESTED_DATE, SOURCE_FILE)]

    def rank(name: Callable[[str], str]) -> Column:
        return F.struct(file_name(F.col(name(SOURCE_FILE))), *[F.col(name(c)) for c in (INGESTED_DATE, SOURCE_FILE, *rest)])
    return rank(str) > rank(lambda c: f"{stored}.{c}")


def latest_row_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str] = (SOURCE_FILE, INGESTED_DATE),
) -> DataFrame:
    """One row per distinct ``keys`` value (NULL-safe), the greatest by ``order_by``.

    Columns and their order are unchanged. ``order_by`` columns may be absent (a feed
    without lineage), in which case the other columns alone decide.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = df.columns
    ranking = [c for c in order_by if c in columns]
    rest = [c for c in columns if c not in keys and c not in ranking]
    # Field names are positional (_0, _1, ...) so user column names cannot collide. Order:
    # file name, load date, file URI, then the remaining columns.
    has_file = SOURCE_FILE in ranking
    fields = [c for c in ranking if c != SOURCE_FILE] + ([SOURCE_FILE] if has_file else []) + rest
    lead = [file_name(SOURCE_FILE).alias("_n")] if has_file else []
    packed = F.struct(*lead, *[F.col(c).alias(f"_{i}") for i, c in enumerate(fields)])
    winners = df.groupBy(*keys).agg(F.max(packed).alias(_WINNER))
    return winners.select(
        *[F.col(k) for k in keys],
        *[F.col(f"{_WINNER}._{i}").alias(c) for i, c in enumerate(fields)],
    ).select(*columns)
