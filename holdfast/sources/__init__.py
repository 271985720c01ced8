"""Source table readers and output table writers."""

from holdfast.sources.files import Sources
from holdfast.sources.table import Table, output_table
from holdfast.sources.table_group import TableGroup

__all__ = ["Sources", "Table", "TableGroup", "output_table"]
