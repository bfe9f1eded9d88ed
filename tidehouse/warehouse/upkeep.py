"""Table maintenance after batch and streaming writes: compacting small files and finding orphaned folders."""

from __future__ import annotations

from itertools import compress

from tidehouse.session import parallel_map
from tidehouse.warehouse.table import VERSIONS_DIR, PartitionValues, Table, Version


def compact(table: Table, small_file_bytes: int = 16 * 2**20) -> list[PartitionValues]:
    """Compact and return the partitions that have multiple files averaging less than ``small_file_bytes``.

    Partitions are selected from the file listing, without scanning any data. Each partition is switched
    atomically. Pause the job that writes to the table while this runs.
    """

    def is_fragmented(values: PartitionValues) -> bool:
        folder = table.partition_folder(values)
        file_count = len(folder.data_files())
        return file_count > 1 and folder.size() < file_count * small_file_bytes

    table.finish_appends()
    all_partitions = sorted(table.partitions())
    fragmented_partitions = list(
        compress(all_partitions, parallel_map(is_fragmented, all_partitions))
    )
    if fragmented_partitions:
        table.switch(
            table.stage_clustered(table.read_partitions(fragmented_partitions))
        )
    return fragmented_partitions


def unused_folders(table: Table) -> list[str]:
    """Return the staging folders that the catalog does not reference: superseded versions and abandoned writes.

    Deleting them is left to the table's owner. It is safe once the last job on the table has
    finished and no query that started before it is still running.
    """
    if table.partition_columns:
        active_locations = [
            table.partition_folder(values).path for values in table.partitions()
        ]
    else:
        active_locations = [table.describe()["location"]]
    # Only report folders with data files. The commit marker next to them must be kept, as it
    # prevents a labelled load from being applied twice.
    versions = [
        Version(table, label) for label in (table.home / VERSIONS_DIR).children()
    ]
    abandoned_paths = {
        version.folder.path for version in versions if version.label[0] == "."
    }
    folders = (
        folder
        for version in versions
        if version.label[0] != "."
        for folder in version.partitions().values()
    )
    return sorted(
        abandoned_paths
        | {folder.path for folder in folders if folder.data_files()}.difference(
            active_locations
        )
    )
