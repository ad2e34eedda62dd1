"""Partitioned Parquet tables that a failed write cannot corrupt.

Every write stages its rows in a new directory, once and in their final layout, and then commits them::

    <table>/data-<id>/<column>=<value>/*.parquet    a standard partitioned Parquet directory
    <table>/notes/state.json                        the current data directory and the table schema
    <table>/retired/                                replaced files, which are no longer read

A full overwrite points the state at a new directory, so it is atomic for readers. Individual partitions and files are
swapped by renames, which the next writer retries if they were interrupted. Each table supports one writer at a time.
Committed files are never deleted here: ``retired`` is left to the storage retention policy.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from wattloom.operators.merge import build_key_lookup, anti_join
from wattloom.operators.placement import (
    in_even_ranges,
    read_with_small_splits,
    read_for_aggregation,
)
from wattloom.sources import files, registration
from wattloom.sources.partitions import (
    Partition,
    PartitionVersions,
    from_folder_value,
    partition_values,
    bump_versions,
    to_folder_value,
)
from wattloom.sources.scratch import COMPRESSION, ENCODING, materialized

# A file with this many events is about 100 MB.
ROWS_PER_FILE = 4_000_000

# The column that holds each row's source file.
FILE_COLUMN = "_file"


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table with one directory per value of ``partition_by``.

    Each write is range-partitioned and sorted by ``order_by``, so a filter on its first column skips most files.
    Partition values are dates, numbers or plain words, which need no escaping in a directory name.
    ``generated`` columns are derived from the others at write time. This keeps hash keys, which are larger than the
    rest of the compressed row, out of shuffles. A write with ``shuffle=False`` still sorts each file, but preserves
    the input partitioning.
    """

    spark: SparkSession
    path: str
    partition_by: str = "event_date"
    order_by: tuple[str, ...] = ()
    generated: Mapping[str, Column] = field(default_factory=dict)
    rows_per_file: int = ROWS_PER_FILE

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return "data" in self._state()

    def schema(self) -> StructType:
        """Return the stored schema."""
        return StructType.fromJson(self._published_state()["schema"])

    def location(self) -> str:
        """Return the path of the current data directory."""
        return f"{self.path}/{self._published_state()['data']}"

    def partitions(self) -> set[Partition]:
        """Return the partitions that have a directory. Some may be empty."""
        data = self._state().get("data")
        return self._partitions_in(f"{self.path}/{data}") if data else set()

    def partitions_from(self, start_date: str) -> set[Partition]:
        """Return the date partitions on or after ``start_date``."""
        return {
            day for day in self.partitions() if day is not None and day >= start_date
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return partition_values(df, col(self.partition_by))

    def stamps(self) -> PartitionVersions | None:
        """Return the current partition versions, for later comparison with ``get_changed_partitions``."""
        return self._state().get("stamps")

    def counted_rows(self) -> int:
        """Return the number of rows appended with ``counted=True``, without scanning data files."""
        return self._state().get("counted_rows", 0)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of any other partition."""
        state = self._published_state()
        if partitions is None:
            return self._read(state, [""])
        existing_partitions = self._partitions_in(f"{self.path}/{state['data']}")
        return self._read(
            state, map(self._folder_name, existing_partitions.intersection(partitions))
        )

    def read_to_sort(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, with input splits small enough to sort within a task."""
        return read_with_small_splits(
            self.spark, lambda session: replace(self, spark=session).read(partitions)
        )

    def read_to_aggregate(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, with parallelism scaled to the input for a high-cardinality aggregation."""
        return read_for_aggregation(
            self.spark, lambda session: replace(self, spark=session).read(partitions)
        )

    def read_files(self, file_names: Iterable[str]) -> DataFrame:
        """Read the files returned by :meth:`files_of`."""
        return self._read(self._published_state(), file_names)

    def read_with_files(
        self, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, with the source file column that :meth:`files_of` requires."""
        return self.read(partitions).withColumn(
            FILE_COLUMN, substring_index("_metadata.file_path", "/", -2)
        )

    @staticmethod
    def files_of(df: DataFrame) -> list[str]:
        """Return the distinct source files of rows read with :meth:`read_with_files`."""
        return [name for (name,) in df.select(FILE_COLUMN).distinct().collect()]

    def clustered(self, df: DataFrame, size: int = 0) -> DataFrame:
        """Drop the generated columns and repartition ``df`` for writing. ``size`` is the estimated row count."""
        df = df.drop(*self.generated)
        if not self.order_by:
            return df.hint("rebalance", self.partition_by)
        return in_even_ranges(df, [self.partition_by, *self.order_by], size)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists; otherwise complete any interrupted swap."""
        self.recover()
        if not self.exists():
            self._switch_to(self._new_folder("data").name, schema)

    def replace(self, df: DataFrame, *, shuffle: bool = True) -> None:
        """Overwrite the table with ``df``. The previous version stays readable until the next overwrite."""
        self.recover()
        self._switch_to(
            self._stage(self._arranged(df, shuffle), "data").name, df.schema
        )

    def append(
        self, df: DataFrame, *, counted: bool = False, shuffle: bool = True
    ) -> None:
        """Append ``df``, creating the table if needed. If ``counted``, add its row count to :meth:`counted_rows`."""
        self.create_if_absent(df.schema)
        staged = self._stage(
            self._arranged(df, shuffle, df.count() if counted and shuffle else 0),
            "staged",
        )
        added_count = (
            self._read(self._state() | {"data": staged.name}, [""]).count()
            if counted
            else 0
        )
        self._swap_in(staged, counted_rows=self.counted_rows() + added_count)

    def missing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Iterable[Partition] | None,
        condition: Column,
    ) -> DataFrame:
        """Return the rows of ``df`` whose key isn't in the table yet, for an idempotent append.

        Only existing rows in ``partitions`` that match ``condition`` are checked.
        There are none unless an earlier attempt failed, so the anti join is usually skipped.
        """
        self.create_if_absent(df.schema)
        existing_partitions = (
            self.partitions()
            if partitions is None
            else self.partitions().intersection(partitions)
        )
        if (
            existing_partitions
            and not (
                existing_df := self.read(existing_partitions).filter(condition)
            ).isEmpty()
        ):
            return anti_join(df, existing_df, keys)
        return df

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        *,
        shuffle: bool = True,
        size: int = 0,
    ) -> None:
        """Overwrite ``partitions`` with ``df`` and update the table schema to match.

        ``df`` may derive from the data it replaces, provided that it was read after :meth:`recover`. With
        ``shuffle=False``, rows are written by the tasks that read them, which suits input that is already ordered.
        ``size`` is the estimated row count, if known, and is used to limit the rows per shuffle task.
        """
        self.create_if_absent(df.schema)
        staged = self._stage(self._arranged(df, shuffle, size), "staged")
        self._swap_in(
            staged,
            list(map(self._folder_name, partitions)),
            schema=df.schema.toNullable().jsonValue(),
        )

    def replace_files(
        self,
        df: DataFrame,
        file_names: Collection[str],
        *,
        shuffle: bool = True,
        size: int = 0,
    ) -> None:
        """Replace the files returned by :meth:`files_of` with ``df``, whose rows may belong to any partition."""
        self._swap_in(
            self._stage(self._arranged(df, shuffle, size), "staged"), list(file_names)
        )

    def replace_keys(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        partitions: Iterable[Partition] | None = None,
    ) -> None:
        """Delete the rows in ``partitions`` that match ``keys_df`` on all its columns, and insert ``df``.

        Only files with a matching row are rewritten. ``keys_df`` is read several times, so it should be materialized.
        """
        self.create_if_absent(df.schema)
        if not self.partitions():
            self.replace_files(df, [], size=keys_df.count())
            return
        with materialized(
            build_key_lookup(keys_df)(self.read_with_files(partitions)).select(
                *keys_df.columns, FILE_COLUMN
            )
        ) as matched_df:
            file_names = self.files_of(matched_df)
            existing_df = self.read_files(file_names)
            unmatched_df = anti_join(existing_df, matched_df, keys_df.columns)
            self.replace_files(
                df.unionByName(unmatched_df),
                file_names,
                size=keys_df.count() + existing_df.count(),
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` by ``keys``, matching existing rows across all partitions."""
        with materialized(df.drop(*self.generated), self.spark) as updates_df:
            self.replace_keys(
                updates_df.select(*keys),
                updates_df.withColumns(dict(self.generated)).select(*df.columns),
            )

    def recover(self) -> None:
        """Complete the pending swap, if any."""
        state = self._state()
        if swap := state.pop("swap", None):
            for folder in sorted(swap["folders"], reverse=True):
                self._swap_folder(
                    state["data"], swap["staged"], folder, **swap["folders"][folder]
                )
            self._publish(
                state
                | {
                    "stamps": bump_versions(
                        state["stamps"], list(map(_parse_partition, swap["folders"]))
                    )
                }
            )

    def register(self, name: str) -> None:
        """Register the table in the session catalog. Subsequent writes keep the entry up to date."""
        if self._state().get("name") != name or not self.spark.catalog.tableExists(
            name
        ):
            self._update_catalog(name)
            self._set_state(self._state() | {"name": name})

    def note(self, name: str):
        """Return the table's JSON metadata entry ``name``, or ``None`` if it isn't set."""
        return files.read_metadata(self.spark, self._note_path(name))

    def set_note(self, name: str, value) -> None:
        """Store a small JSON value as table metadata."""
        if self.note(name) != value:
            files.write_metadata(self.spark, self._note_path(name), value)

    def _note_path(self, name: str) -> str:
        return f"{self.path}/notes/{name}.json"

    def _state(self) -> dict:
        try:
            state = self.note("state")
        except files.CorruptMetadataError:
            state = None
        if state is None:
            state = self.note("state_copy")
        if state is None and set(files.list_names(self.spark, self.path)) - {"notes"}:
            raise FileExistsError(
                f"{self.path} holds files, but not the state of a table"
            )
        return state or {}

    def _set_state(self, state: dict) -> None:
        """Write the state and a backup copy, since the table is unreadable without it."""
        for name in ("state", "state_copy"):
            files.write_metadata(self.spark, self._note_path(name), state)

    def _published_state(self) -> dict:
        state = self._state()
        if "data" not in state:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return state

    def _publish(self, state: dict) -> None:
        self._set_state(state)
        if "name" in state:
            self._update_catalog(state["name"])

    def _update_catalog(self, name: str) -> None:
        registration.create_database(self.spark, name, self.path)
        registration.register_external_table(
            self.spark, name, self.location(), self.schema(), self.partition_by
        )

    def _folder_name(self, partition: Partition) -> str:
        return f"{self.partition_by}={to_folder_value(partition)}"

    def _partitions_in(self, folder: str) -> set[Partition]:
        return set(
            map(
                _parse_partition,
                files.list_names(self.spark, folder, f"{self.partition_by}=*"),
            )
        )

    def _read(self, state: dict, relative_paths: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        location = f"{self.path}/{state['data']}"
        paths = [
            files.escape_glob(f"{location}/{path}") for path in sorted(relative_paths)
        ]
        reader = self.spark.read.schema(schema).options(
            **{"basePath": location} if paths else {}
        )
        return reader.parquet(*paths).select(*schema.fieldNames())

    def _arranged(
        self, df: DataFrame, shuffle: bool = True, size: int = 0
    ) -> DataFrame:
        sort_columns = [self.partition_by, *self.order_by]
        partitioned_df = (
            self.clustered(df, size) if shuffle else df.drop(*self.generated)
        )
        return (
            partitioned_df.sortWithinPartitions(*sort_columns)
            .withColumns(dict(self.generated))
            .select(*df.columns)
        )

    def _new_folder(self, prefix: str) -> files.ManagedFolder:
        if not self.exists():
            # An empty state distinguishes an incomplete first write from a table that has lost its state.
            self._set_state({})
        return files.ManagedFolder(self.spark, self.path, prefix)

    def _stage(self, sorted_df: DataFrame, prefix: str) -> files.ManagedFolder:
        """Write rows to a new staging directory that isn't visible to readers."""
        folder = self._new_folder(prefix)
        try:
            self._write(sorted_df, folder.path)
        except BaseException:
            folder.delete()
            raise
        return folder

    def _write(self, sorted_df: DataFrame, folder: str) -> None:
        writer = sorted_df.write.mode("append").options(
            **ENCODING, maxRecordsPerFile=self.rows_per_file
        )
        writer.partitionBy(self.partition_by).parquet(folder, compression=COMPRESSION)

    def _switch_to(self, data: str, schema: StructType) -> None:
        state = self._state()
        state_updates = {
            "data": data,
            "previous": state.get("data"),
            "schema": schema.toNullable().jsonValue(),
        }
        self._publish(
            state
            | state_updates
            | {"stamps": bump_versions(None, None), "counted_rows": 0}
        )
        self._retire_unused_folders()

    def _swap_in(
        self, staged: files.ManagedFolder, outgoing: Sequence[str] = (), **state_updates
    ) -> None:
        """Replace the ``outgoing`` directories and files with staged data. Writing the state is the commit point."""
        incoming = map(self._folder_name, self._partitions_in(staged.path))
        folders = {folder: {"arrives": True, "outgoing": []} for folder in incoming}
        for name in outgoing:
            folders.setdefault(
                name.partition("/")[0], {"arrives": False, "outgoing": []}
            )["outgoing"].append(name)
        self._set_state(
            self._state()
            | state_updates
            | {"swap": {"staged": staged.name, "folders": folders}}
        )
        self.recover()
        staged.delete()
        self._retire_unused_folders()

    def _swap_folder(
        self,
        data: str,
        staged: str,
        folder: str,
        arrives: bool,
        outgoing: Sequence[str],
    ) -> None:
        spark = self.spark
        source = f"{self.path}/{staged}/{folder}"
        target = f"{self.path}/{data}/{folder}"
        if arrives and not files.exists(spark, source):
            return
        for name in outgoing:
            if files.exists(spark, f"{self.path}/{data}/{name}"):
                files.move(
                    spark,
                    f"{self.path}/{data}/{name}",
                    f"{self.path}/retired/by-{staged}/{name}",
                )
        if arrives and not files.exists(spark, target):
            files.move(spark, source, target)
        elif arrives:
            for name in files.list_names(spark, source, "part-*"):
                files.move(spark, f"{source}/{name}", f"{target}/{name}")

    def _retire_unused_folders(self) -> None:
        """Move versions older than the previous one, and orphaned staging directories, to ``retired``."""
        state = self._state()
        for name in files.list_names(self.spark, self.path, "{data,staged}-*"):
            if name not in (state["data"], state["previous"]):
                files.move(
                    self.spark, f"{self.path}/{name}", f"{self.path}/retired/{name}"
                )


def _parse_partition(folder: str) -> Partition:
    return from_folder_value(folder.split("=", 1)[1])
