"""Table readers, the JSON array scanner and output locations."""
from .storage import checkpoint_dir, cut_lineage, new_run_dir, write_table
from .tables import SCHEMAS, read_table, schema_of

__all__ = ["SCHEMAS", "checkpoint_dir", "cut_lineage", "new_run_dir", "read_table",
           "schema_of", "write_table"]
