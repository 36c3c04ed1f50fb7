"""Reading the governed tables and writing job outputs."""

from veil.sources.tables import Source, read_table
from veil.sources.store import checkpoint_root, new_run_dir, write_and_reread

__all__ = ["Source", "read_table", "checkpoint_root", "new_run_dir", "write_and_reread"]
