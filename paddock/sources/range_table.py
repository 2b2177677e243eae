"""Tables stored in ranges of a key, so that loading some keys again rewrites only the ranges they lie in.

Every load writes the ranges it changes to a folder of its own, then publishes a list that
names the folder of each range. Readers follow the newest list: they see a load whole or not
at all, and no file is replaced while it is read. Files of other ranges stay as they are.
Folders that no list names any more are left for the operators of the store to remove.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Race ids are year, venue and meeting in turn; a range of this width holds one venue's year.
RACE_RANGE = 10**6


class RangeTable:
    """A table in one folder, keyed by whole numbers. One load at a time can publish; a second one at once fails."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str = "race_id", width: int = RACE_RANGE):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.key, self.width = key, width

    def _range(self) -> Column:
        return F.floor(F.col(self.key) / self.width).cast("bigint")

    def _published(self) -> tuple[int, dict[int, str]]:
        """The newest list: its version, 0 if there is none, and the folder of each range."""
        try:
            lists = self.spark.read.parquet(f"{self.folder}/lists")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        version = lists.agg(F.max("version")).first()[0]
        found = lists.where(F.col("version") == version).select("key_range", "load").collect()
        return version, {r["key_range"]: r["load"] for r in found if r["key_range"] is not None}

    def exists(self) -> bool:
        """Whether anything was ever stored here."""
        return self._published()[0] > 0

    def read(self, ranges: list[int] | None = None) -> DataFrame:
        """The stored rows, or those of some ranges only."""
        _, stored = self._published()
        paths = [f"{self.folder}/rows/load={load}/key_range={r}" for r, load in stored.items() if ranges is None or r in ranges]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def create(self, rows: DataFrame) -> None:
        """Store all rows, in place of any that are there."""
        self._publish(self._write(rows), keep={})

    def replace(self, batch: DataFrame, loaded: DataFrame) -> list[int]:
        """Give every key of ``loaded`` exactly its rows of ``batch``; returns the ranges that were rewritten.

        Keys whose stored rows equal those of the batch, repeats included, count as unchanged, so loading a batch
        again writes nothing. Both inputs are read several times and should be stored.
        """
        keys = loaded.select(self.key).dropDuplicates()
        touched = self._ranges(keys)
        stored = self._fingerprints(self.read(touched).join(keys, self.key, "left_semi"), "stored")
        given = self._fingerprints(batch.join(keys, self.key, "left_semi"), "given")
        differing = stored.join(given, self.key, "full").where(~F.col("stored").eqNullSafe(F.col("given"))).select(self.key)
        log = f"{self.folder}/changes/load={uuid.uuid4().hex}"
        differing.write.parquet(log)
        changed = self.spark.read.schema(differing.schema).parquet(log)
        ranges = self._ranges(changed)
        if ranges:
            rest = self.read(ranges).join(changed, self.key, "left_anti")
            load = self._write(rest.unionByName(batch.select(*self.schema.names).join(changed, self.key, "left_semi")))
            self._publish(load, keep={r: at for r, at in self._published()[1].items() if r not in ranges})
        return ranges

    def _ranges(self, keys: DataFrame) -> list[int]:
        return sorted(r[0] for r in keys.select(self._range()).distinct().collect())

    def _fingerprints(self, rows: DataFrame, name: str) -> DataFrame:
        """One value for all rows of a key, whatever their order. Hashes skip nulls, so where they stand is hashed too."""
        columns = [F.col(c) for c in self.schema.names]
        row = F.xxhash64(*columns, *(c.isNull() for c in columns)).cast("decimal(20, 0)")
        return rows.groupBy(self.key).agg(F.struct(F.count("*"), F.sum(row)).alias(name))

    def _write(self, rows: DataFrame) -> str:
        load = uuid.uuid4().hex
        (rows.select(*self.schema.names, self._range().alias("key_range")).hint("rebalance", "key_range")
         .write.partitionBy("key_range").parquet(f"{self.folder}/rows/load={load}"))
        return load

    def _publish(self, load: str, keep: dict[int, str]) -> None:
        version = self._published()[0] + 1
        schema = StructType([*self.schema.fields]).add("key_range", "long")
        written = self.spark.read.schema(schema).parquet(f"{self.folder}/rows/load={load}").select("key_range").distinct().collect()
        folders = keep | {r[0]: load for r in written if r[0] is not None}
        # A list of an empty table has one line without a range, so that the table still exists.
        lines = self.spark.createDataFrame(list(folders.items()) or [(None, load)], "key_range bigint, load string")
        lines.coalesce(1).write.parquet(f"{self.folder}/lists/version={version}")
