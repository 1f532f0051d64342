"""Sources and sinks: declared-schema table readers, workbooks, shapefiles, regional CSV, spatial Parquet."""

from moradia.sources.regional_csv import (
    REGIONAL_DIALECT,
    read_partitioned_csv,
    read_regional_csv,
    write_partitioned_csv,
    write_regional_csv,
)
from moradia.sources.tables import read_fixes, read_outlines, read_persons, read_points, read_table, write_table

__all__ = [
    "REGIONAL_DIALECT",
    "read_fixes",
    "read_outlines",
    "read_partitioned_csv",
    "read_persons",
    "read_points",
    "read_regional_csv",
    "read_table",
    "write_partitioned_csv",
    "write_regional_csv",
    "write_table",
]
