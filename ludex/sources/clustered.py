"""Rows laid out on storage so that a search by any of several columns reads little of them.

Each column's values are cut into bands of about equally many rows. The bits of a row's bands are interleaved to
its place on a Z-shaped curve, and the rows are stored in that order. So every file holds a small range of each
column, and Parquet's minimum and maximum values let Spark skip the others for any filter on these columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.session import cut_lineage

BAND_BITS = 6  # 64 bands for each column
ROWS_PER_FILE = 1_000_000
FEWEST_FILES = 32  # small tables are cut as well; their files cost little to open


def _band(column: str, bounds: list | None) -> Column:
    """How many of the ascending bounds a value reaches; 0 for NULL, and if all values are NULL."""
    return F.size(F.filter(F.lit(bounds or []).cast("array<double>"), lambda b: b <= F.col(column)))


def _place(bands: list[Column]) -> Column:
    """The bits of all bands in turn, highest first."""
    bits = [F.shiftleft(F.getbit(band.cast("bigint"), F.lit(bit)).cast("bigint"), bit * len(bands) + i)
            for bit in range(BAND_BITS) for i, band in enumerate(bands)]
    return reduce(Column.bitwiseOR, bits)


def clustered(rows: DataFrame, columns: list[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """The same rows, partitioned and sorted for searches by the given number columns; write them as they come."""
    rows = rows.transform(cut_lineage)
    shares = [i / 2**BAND_BITS for i in range(1, 2**BAND_BITS)]
    total, *bounds = rows.agg(F.count(F.lit(1)), *[F.percentile_approx(F.col(c).cast("double"), shares) for c in columns]).first()
    place = _place([_band(c, b) for c, b in zip(columns, bounds)])
    # Ranges go on within a place by a hash of the row, so that very many alike rows are shared out between files.
    files = max(FEWEST_FILES, total // rows_per_file)
    # The place is a column of its own, so that sorting doesn't compute it at every comparison.
    placed = rows.select("*", place.alias("_place"))
    return placed.repartitionByRange(files, "_place", F.hash(*rows.columns)).sortWithinPartitions("_place", *columns).drop("_place")
