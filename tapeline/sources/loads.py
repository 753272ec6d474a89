"""Parquet tables written as numbered incremental loads, for idempotent jobs.

Each load is a ``load=N`` directory that is committed atomically, and rewriting an existing load is a no-op.
A job that numbers its loads by micro-batch or by date can therefore be interrupted at any point and rerun.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, struct, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from tapeline.sources import storage

_LOAD = "load"

_listings: ContextVar[dict[str, set[int]]] = ContextVar("listings")


@contextmanager
def remembered_listings(listings: dict[str, set[int]]) -> Iterator[None]:
    """Cache load IDs in ``listings`` so each directory is listed once. Only safe for the tables' single writer."""
    token = _listings.set(listings)
    try:
        yield
    finally:
        _listings.reset(token)


@dataclass(frozen=True)
class LoadTable:
    """A single-writer table. If ``key`` is set, loads are upserted on those columns, which must be non-null.

    A row whose ``required`` column is null is a tombstone that deletes its key. Files are sorted by ``sort_by`` so
    that filters on that column can skip most files using Parquet statistics.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    required: str | None = None
    sort_by: str | None = None

    def loads(self) -> list[int]:
        """Return the IDs of the committed loads in ascending order."""
        return self._numbers(self.path)

    def newest(self) -> int:
        """Return the latest load ID, even if its rows remain only in a base snapshot, or -1 if there are no loads."""
        return max(self.loads()[-1:] + self._numbers(self._bases)[-1:], default=-1)

    def write(self, df: DataFrame, load: int | None = None) -> int:
        """Write ``df``, which must have unique keys, as the given load (default: the next one). Return the load ID."""
        load = self.newest() + 1 if load is None else load
        self._store(df.select(*self._layout.names), self.path, load)
        return load

    def replace(self, old_df: DataFrame, new_df: DataFrame, load: int) -> None:
        """Replace the current rows in ``old_df`` with ``new_df``, writing only upserts and tombstones."""
        values = struct(*[name for name in self._layout.names if name not in self.key])
        joined_df = new_df.join(
            old_df.select(*self.key, values.alias("_old")), list(self.key), "full"
        )
        self.write(joined_df.filter(~values.eqNullSafe(col("_old"))), load)

    def read_loads(self, load_ids: Sequence[int]) -> DataFrame:
        """Read the given loads as written, including superseded rows."""
        if not load_ids:
            return self.spark.createDataFrame([], self._layout).limit(0)
        return self._scan(self.path, load_ids).drop(_LOAD)

    def read_after(self, load: int) -> DataFrame:
        """Read all loads after ``load``, or the full table if some of them may remain only in the base snapshot."""
        later_ids = [n for n in self.loads() if n > load]
        base_ids = self._numbers(self._bases)[-1:]
        is_complete = (
            not base_ids
            or sum(n <= base_ids[0] for n in later_ids) >= base_ids[0] - load
        )
        return self.read_loads(later_ids) if is_complete else self.read()

    def read(self) -> DataFrame:
        """Read the current rows. The base, usually most of the table, is only anti-joined against later loads."""
        base_dir, base_id, delta_ids = self._parts()
        if base_id is None:
            return self.read_loads([])
        base_df = self._scan(base_dir, [base_id]).drop(_LOAD)
        if not delta_ids:
            return base_df
        changes_df = self._scan(self.path, delta_ids)
        if self.key:
            base_df = base_df.join(changes_df, list(self.key), "left_anti")
            dedup_window = Window.partitionBy(*self.key).orderBy(desc(_LOAD))
            changes_df = changes_df.withColumn(
                "age", row_number().over(dedup_window)
            ).filter("age = 1")
        if self.required:
            changes_df = changes_df.dropna(subset=self.required)
        return base_df.select(*self._layout.names).union(
            changes_df.select(*self._layout.names)
        )

    def consolidate(self, min_loads: int = 32) -> None:
        """Compact the table into a new base snapshot when needed, to keep reads cheap.

        Every ``min_loads`` loads, compaction runs if the later loads have reached the size of the base, which bounds
        write amplification. It is forced after ``min_loads`` squared loads. Cleanup of the compacted directories is
        left to the storage retention policy.
        """
        base_dir, base_id, delta_ids = self._parts()
        if not delta_ids or len(delta_ids) % min_loads:
            return
        size = sum(
            storage.get_size_bytes(self.spark, f"{self.path}/{_LOAD}={load}")
            for load in delta_ids
        )
        if len(delta_ids) >= min_loads**2 or size >= storage.get_size_bytes(
            self.spark, f"{base_dir}/{_LOAD}={base_id}"
        ):
            df = self.read()
            if self.sort_by:
                df = df.repartitionByRange(self.sort_by, xxhash64(*df.columns))
            self._store(df, self._bases, delta_ids[-1])

    @property
    def _layout(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    @property
    def _bases(self) -> str:
        return f"{self.path}/_bases"

    def _store(self, df: DataFrame, directory: str, load: int) -> None:
        sorted_df = (
            df.sortWithinPartitions(*self.partition_by, self.sort_by)
            if self.sort_by
            else df
        )
        storage.write_once(sorted_df, f"{directory}/{_LOAD}={load}", self.partition_by)
        _listings.get({}).get(directory, set()).add(load)

    def _numbers(self, directory: str) -> list[int]:
        cache = _listings.get({})
        if directory not in cache:
            names = storage.entry_names(self.spark, directory)
            cache[directory] = {
                int(name.removeprefix(f"{_LOAD}="))
                for name in names
                if name.startswith(f"{_LOAD}=")
            }
        return sorted(cache[directory])

    def _parts(self) -> tuple[str, int | None, list[int]]:
        """Return the base directory, base ID and later load IDs. Until compaction, the base is the first load."""
        load_ids = self.loads()
        base_ids = self._numbers(self._bases)
        if base_ids:
            return (
                self._bases,
                base_ids[-1],
                [load for load in load_ids if load > base_ids[-1]],
            )
        return self.path, min(load_ids, default=None), load_ids[1:]

    def _scan(self, directory: str, load_ids: Sequence[int]) -> DataFrame:
        schema = StructType([*self._layout.fields, StructField(_LOAD, LongType())])
        reader = self.spark.read.schema(schema).option("basePath", directory)
        return reader.parquet(
            *[f"{directory}/{_LOAD}={load}" for load in load_ids]
        ).select(*schema.names)
