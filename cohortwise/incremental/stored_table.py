"""A Parquet table updated in numbered batches, for clusters without a table format.

Each batch writes only its own rows to a new folder and is committed by marking that folder
complete. An interrupted write leaves the last committed state readable, and a replay is a no-op.
"""

import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwise.incremental.parts import TableLayout, TablePart
from cohortwise.operators.skew import keep_first, matching
from cohortwise.sources.folders import Folder
from cohortwise.sources.scratch import cached
from cohortwise.sources.tables import create_local_df

# Tiered compaction fan-in: this many batches are merged into one part, and so on for those parts.
MERGE_EVERY = 8

# A keyed table is fully compacted once its deltas exceed both this fraction of the base part and
# this row count. This keeps amortised write amplification constant.
COMPACTION_RATIO = 0.5
FOLD_ROWS = 100_000


class StoredTable:
    """A versioned table that upserts batches by ``keys``, or appends them if there are no keys.

    ``layout`` sets the column on which lookups avoid shuffling stored rows. For a keyed table, it
    must be one of the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        layout: TableLayout = TableLayout(),
    ):
        if keys and layout.on not in (None, *keys):
            raise ValueError(f"the lookup column {layout.on} must be one of the keys")
        self.spark = spark
        self.folder = Folder(spark, path)
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self._layout = layout
        self._schema = f"{schema}, _batch bigint, _removed boolean"
        self._complete: dict[str, TablePart] = {}

    def last_batch(self) -> int:
        """Return the latest committed batch number, or -1 if there is none."""
        return max((part.last for part in self._listed()), default=-1)

    def last_note(self) -> object:
        """Return the ``note`` metadata stored with the latest committed batch."""
        parts = self._parts()
        return parts[-1].facts["note"] if parts else None

    def write(
        self,
        batch: int,
        rows: DataFrame,
        removed: Column | bool = False,
        note: object = None,
        like: DataFrame | None = None,
    ) -> None:
        """Write a batch with a small JSON ``note`` as metadata, unless it is already committed.

        Rows flagged by ``removed`` are tombstones: they delete their key unless the batch also has
        a new row for it. ``rows`` is cached to compute statistics, unless ``like`` provides a
        cheap DataFrame with approximately the same rows.
        """
        if batch <= self.last_batch():
            return
        meta_cols = [
            F.lit(batch).cast("long").alias("_batch"),
            F.lit(removed).alias("_removed"),
        ]
        batch_df = rows.select(*self.columns, *meta_cols)
        with cached(batch_df) if like is None else nullcontext(like) as sizing_df:
            self._new_part(batch, batch).write(batch_df, sizing_df, note)

        base_count, *delta_counts = [part.facts["rows"] for part in self._parts()]
        span = 1
        while batch and batch % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        if self.keys and sum(delta_counts) > max(
            COMPACTION_RATIO * base_count, FOLD_ROWS
        ):
            self.compact()
        elif span > 1:
            self.compact(after=batch - span)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the snapshot as of batch ``through``, which defaults to the latest."""
        return self._live(self._merged(self._parts(through)))

    def lookup(
        self,
        lookup_df: DataFrame,
        on: str,
        through: int | None = None,
        after: int = -1,
        within: Column | bool = True,
    ) -> DataFrame:
        """Return rows written after batch ``after`` that match ``lookup_df`` on column ``on``.

        ``within`` is a predicate on immutable columns, such as the layout's partition column.
        A lookup on any column other than the layout's lookup column requires a full table scan.
        """
        parts = [part for part in self._parts(through) if part.last > after]
        condition = (F.col("_batch") > after) & F.lit(within)
        if not parts:
            return self._live(self._union([]))
        if on != self._layout.on:
            return matching(
                self._live(self._merged(parts).filter(condition)), lookup_df, on
            )
        lookup_keys = lookup_df.select(on).dropna().distinct()
        count = lookup_keys.count()
        matched = self._union(
            part.matching(lookup_keys, count).filter(condition) for part in parts
        )
        return self._live(self._latest(matched) if len(parts) > 1 else matched)

    def written_in(self, batch: int) -> DataFrame:
        """Return the rows inserted or updated by ``batch``."""
        parts = sorted(
            (p for p in self._listed() if p.last == batch), key=lambda p: -p.first
        )
        rows = self._union(part.rows for part in parts[:1])
        return self._live(rows.filter(F.col("_batch") == batch))

    def compact(self, after: int = -1) -> None:
        """Merge batches newer than ``after`` into one part.

        After a full compaction, reads are plain scans.
        """
        parts = [part for part in self._parts() if part.first > after]
        if len(parts) > 1:
            compacted = self._new_part(parts[0].first, parts[-1].last)
            all_versions = self._union(part.rows for part in parts)
            compacted.write(self._merged(parts), all_versions, parts[-1].facts["note"])

    def superseded(self, since: int) -> list[str]:
        """List folders unused by any snapshot from batch ``since`` on, for retention cleanup."""
        unreferenced = set(self._listed()) - set(self._parts(since))
        return sorted(part.folder.path for part in unreferenced if part.last <= since)

    def _part(self, name: str, first: int, last: int) -> TablePart:
        key_cols = self.keys or self.columns
        return TablePart(
            self.folder / name, first, last, self._schema, key_cols, self._layout
        )

    def _new_part(self, first: int, last: int) -> TablePart:
        return self._part(
            f"batches-{first:08d}-{last:08d}-{uuid.uuid4().hex}", first, last
        )

    def _listed(self) -> list[TablePart]:
        """List the committed parts. They are immutable, so each is checked once and cached."""
        names = self.folder.names()
        for name in set(names) - set(self._complete):
            match = re.fullmatch(r"batches-(\d+)-(\d+)-\w+", name)
            if match and (self.folder / name).is_complete():
                self._complete[name] = self._part(name, int(match[1]), int(match[2]))
        return [self._complete[name] for name in names if name in self._complete]

    def _parts(self, through: int | None = None) -> list[TablePart]:
        """Return the fewest committed parts covering batches up to ``through``, oldest first."""
        selected = []
        for part in sorted(self._listed(), key=lambda part: (-part.last, part.first)):
            if through is None or part.last <= through:
                selected.append(part)
                through = part.first - 1
        return selected[::-1]

    def _union(self, dfs: Iterable[DataFrame]) -> DataFrame:
        dfs = list(dfs) or [create_local_df(self.spark, [], self._schema)]
        return reduce(DataFrame.unionByName, dfs)

    def _merged(self, parts: Sequence[TablePart]) -> DataFrame:
        if not self.keys or len(parts) < 2:
            return self._union(part.rows for part in parts)
        # The base part is by far the largest, so filter it in place and rank only the deltas.
        base, *deltas = parts
        changes = self._union(part.rows for part in deltas)
        return base.without(changes).unionByName(self._latest(changes))

    def _latest(self, rows: DataFrame) -> DataFrame:
        newest_first = [F.desc("_batch"), F.asc("_removed")]
        return keep_first(rows, self.keys, newest_first) if self.keys else rows

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col("_removed")).select(*self.columns)
