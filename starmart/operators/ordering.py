"""Source order of landed rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_COL = "src_file"
ROW_COL = "src_row"


def source_order(file_col: str = FILE_COL, row_col: str = ROW_COL) -> Column:
    """Sortable position of a row: file name (byte order), then 1-based row in the file.

    Spark compares strings by their UTF-8 bytes, so struct ordering gives the
    source order directly, with no global numbering pass.
    """
    return F.struct(F.col(file_col).alias("file"), F.col(row_col).cast("long").alias("row"))
