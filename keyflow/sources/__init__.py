"""Readers for the keyed tables, in-program datasets and the shared output folder."""

from keyflow.sources.rows import from_rows, int_range
from keyflow.sources.storage import materialize, new_output_dir, shared_root, write_table
from keyflow.sources.tables import SCHEMAS, load_table, table_path

__all__ = [
    "SCHEMAS", "from_rows", "int_range", "load_table", "materialize", "new_output_dir", "shared_root",
    "table_path", "write_table",
]
