"""Tables kept as numbered snapshots on shared storage.

A keyed result table (totals, drill-down results, the request queue) is a
folder of ``version=N-<attempt>`` snapshots.  A writer adds version N+1 in a
fresh attempt folder next to the old ones; Spark's job commit writes
``_SUCCESS`` last, and readers take the newest version that has it.  A crash
mid-write therefore never exposes a partial table, nothing is ever deleted or
overwritten, and writing a version that is already committed (a replayed
micro-batch) is skipped, so the table stays the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pnlscope.sources import files

_PREFIX = "version="


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def new_path(self, version: int) -> str:
        """A fresh attempt folder for ``version``."""
        return f"{self.root}/{_PREFIX}{version:010d}-{uuid.uuid4().hex[:12]}"

    def _committed(self) -> dict[int, str]:
        found: dict[int, str] = {}
        for name in sorted(files.list_dirs(self.spark, self.root)):
            if not name.startswith(_PREFIX):
                continue
            number = int(name[len(_PREFIX):].split("-", 1)[0])
            path = f"{self.root}/{name}"
            if number not in found and files.exists(self.spark, f"{path}/_SUCCESS"):
                found[number] = path
        return found

    def versions(self) -> list[int]:
        return sorted(self._committed())

    def path_of(self, version: int) -> str:
        return self._committed()[version]

    def current_version(self) -> int:
        versions = self.versions()
        return versions[-1] if versions else 0

    def read(self, version: int | None = None) -> DataFrame:
        """The newest complete snapshot (or a given one); empty if none."""
        version = self.current_version() if version is None else version
        if version == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path_of(version))

    def read_all(self) -> DataFrame:
        """The rows of all complete snapshots, each with its ``version``.

        The version is read once for each file, as the value of a partition folder.
        """
        paths = self._committed().values()
        if not paths:
            return self.spark.createDataFrame([], self.schema).withColumn("version", F.lit(0).cast("long"))
        schema = StructType([*self.schema.fields, StructField("version", StringType())])
        number = F.substring_index("version", "-", 1).cast("long")
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths).select(
            *self.schema.fieldNames(), number.alias("version"))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next (or the given) version and return it.

        A given version that is already committed is left as it is.
        """
        if version is None:
            version = self.current_version() + 1
        elif version in self._committed():
            return version
        df.select(*self.schema.fieldNames()).write.parquet(self.new_path(version))
        return version
