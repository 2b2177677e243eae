"""Which labelled rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_column: str) -> Column:
    """Whether a row is kept apart for testing: a third of all, by the checksum of the id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1
