"""Partition rewrites that compact small files into sorted ones or remove dropped columns."""

from collections.abc import Iterable, Iterator

from wattloom.sources.partitions import Partition
from wattloom.sources.table import Table

PARTITIONS_PER_BATCH = 31


def compact(
    table: Table,
    partitions: Iterable[Partition] | None = None,
    partitions_per_batch: int = PARTITIONS_PER_BATCH,
) -> None:
    """Compact ``partitions`` (all by default) into files with non-overlapping ranges of the table's sort key.

    Appends and streaming writes leave many small files with overlapping ranges. Compaction changes no rows. It runs
    in batches, and an interrupted batch is completed by the table's next writer.
    """
    table.recover()
    for batch in _batch_partitions(
        table.partitions() if partitions is None else partitions, partitions_per_batch
    ):
        df = table.read(batch)
        table.replace_partitions(df, batch, size=df.count())


def mark_for_column_drop(table: Table, partitions: Iterable[Partition]) -> None:
    """Record that the files in ``partitions`` contain columns that are about to be dropped from the schema."""
    table.set_note("untrimmed", sorted(partitions, key=str))


def drop_obsolete_columns(table: Table) -> None:
    """Rewrite the marked partitions with the current schema, without a shuffle. Resumes after an interruption."""
    pending = set(table.note("untrimmed") or ())
    for batch in _batch_partitions(pending, PARTITIONS_PER_BATCH):
        table.replace_partitions(table.read_to_sort(batch), batch, shuffle=False)
        pending = pending.difference(batch)
        mark_for_column_drop(table, pending)


def _batch_partitions(
    partitions: Iterable[Partition], batch_size: int
) -> Iterator[list[Partition]]:
    ordered = sorted(partitions, key=str)
    return (
        ordered[start : start + batch_size]
        for start in range(0, len(ordered), batch_size)
    )
