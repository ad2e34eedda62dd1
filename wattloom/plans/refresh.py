"""Incremental refresh of derived tables, at a cost proportional to the changed data rather than the full history.

A derived table records the version stamps of its sources at each refresh. The next refresh processes
exactly the dates written since then, regardless of which job wrote them or how many attempts failed.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wattloom.operators.merge import build_key_lookup
from wattloom.sources.partitions import Partition, get_changed_partitions
from wattloom.sources.table import Table

# Event date partitions, or None for all partitions.
Dates = Collection[Partition] | None


@contextmanager
def changed_dates(table: Table, sources: Sequence[Table]) -> Iterator[Dates]:
    """Yield the dates in ``sources`` that ``table`` hasn't processed, and mark them processed if the block succeeds.

    Yields None (all dates) if the table doesn't exist or was last written outside this context manager.
    """
    table.recover()
    versions = [source.stamps() for source in sources]
    checkpoint = table.note("sources")
    if (
        checkpoint
        and table.exists()
        and get_changed_partitions(checkpoint["own"], table.stamps()) == set()
    ):
        changes = [
            get_changed_partitions(old, new)
            for old, new in zip(checkpoint["sources"], versions, strict=True)
        ]
        yield None if None in changes else set().union(*changes)
    else:
        yield None
    table.set_note("sources", {"sources": versions, "own": table.stamps()})


def reset_source_versions(table: Table) -> None:
    """Clear the recorded source versions, so the next refresh of ``table`` processes all dates."""
    table.set_note("sources", None)


def refresh(
    table: Table,
    sources: Sequence[Table],
    compute_rows: Callable[[Dates], DataFrame],
    keys: DataFrame | None = None,
) -> None:
    """Overwrite the partitions of ``table`` that changed in ``sources`` with the output of ``compute_rows``.

    Pass ``keys``, such as a few building-days, to recompute only the matching rows and rewrite only their files.
    The caller must ensure that these keys cover every change since the last refresh.
    """
    with changed_dates(table, sources) as dates:
        if dates is None:
            table.replace(compute_rows(None))
        elif dates and keys is None:
            table.replace_partitions(compute_rows(dates), dates)
        elif dates:
            table.replace_keys(keys, build_key_lookup(keys)(compute_rows(dates)), dates)
