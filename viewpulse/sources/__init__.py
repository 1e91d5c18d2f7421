"""Reading inputs and writing outputs."""

from viewpulse.sources.files import copy_dataset, read_lines, read_table, write_lines
from viewpulse.sources.workspace import new_run_dir, work_root

__all__ = ["copy_dataset", "new_run_dir", "read_lines", "read_table", "work_root", "write_lines"]
