"""Writers: partitioned appends and overwrites, table replacement, CSV, external tables."""

from stowage.sinks.writers import (
    LAYER_MATERIALIZATION,
    append_rows,
    empty_partitions,
    ensure_table,
    materialize,
    export_table,
    overwrite_partitions,
    replace_partitioned,
    replace_table,
    write_clustered,
    write_csv,
)

__all__ = [
    "LAYER_MATERIALIZATION",
    "empty_partitions",
    "ensure_table",
    "materialize",
    "append_rows",
    "export_table",
    "overwrite_partitions",
    "replace_partitioned",
    "replace_table",
    "write_clustered",
    "write_csv",
]
