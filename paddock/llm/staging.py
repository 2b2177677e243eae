"""Tables that a job writes to shared storage and reads again, so that later steps don't repeat earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.session import new_run_dir


def staged(rows: DataFrame, job: str) -> DataFrame:
    """The rows, written as Parquet under the session's shared folder and read back."""
    folder = new_run_dir(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
