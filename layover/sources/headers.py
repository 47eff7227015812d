"""Detect and drop header lines. Files may be concatenated, so headers can appear anywhere or be missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header regex for each file type. Only the first field of a flights header is fixed.
HEADER_PATTERNS = {
    "flights": r"(?i)year(,|\z)",
    "airports": r'"iata","airport","city","state","country","lat","long"\s*\z',
    "carriers": r"Code,Description\s*\z",
}


def is_header(line: Column, file_type: str) -> Column:
    return line.rlike(rf"\A{HEADER_PATTERNS[file_type]}")


def drop_headers(lines: DataFrame, file_type: str) -> DataFrame:
    return lines.filter(~is_header(F.col("line"), file_type))
