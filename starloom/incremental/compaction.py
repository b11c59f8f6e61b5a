"""Compact the small data directories that streams and merges add to a table over time."""

from starloom.sources.warehouse import Warehouse


def compact_table(warehouse: Warehouse, table_name: str) -> None:
    """Rewrite each partition that spans multiple directories into a single one. The data is unchanged."""
    with warehouse.update() as txn:
        files = txn.state.files(table_name)
        if files.partition_by:
            files = files.only(
                value
                for value, folders in files.partitions().items()
                if len(folders) > 1
            )
        if len(files.folders) > 1:
            txn.rewrite(table_name, files)
