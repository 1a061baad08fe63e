"""Table readers with declared schemas, external sources and sinks."""

from tessera.sources.sinks import append_rows, create_view, materialize, write_table
from tessera.sources.tables import (
    read_csv, read_database, read_positional_csv, read_table, stream_path, table_path,
)
from tessera.sources.workspace import ensure_checkpoint_dir, run_folder, shared_root

__all__ = [
    "append_rows", "create_view", "ensure_checkpoint_dir", "materialize", "read_csv",
    "read_database", "read_positional_csv", "read_table", "run_folder", "shared_root", "stream_path", "table_path", "write_table",
]
