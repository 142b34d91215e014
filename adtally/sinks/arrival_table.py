"""An append-only Parquet table partitioned by arrival date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from adtally.session import direct_writes
from adtally.sinks import files


@dataclass(frozen=True)
class ArrivalTable:
    """A table stored at ``location``, with a DDL ``schema`` that includes ``partition_date``."""

    spark: SparkSession
    location: str
    schema: str

    def read(self, file_column: str | None = None) -> DataFrame:
        """Read the table, which is empty before the first append. Date filters prune partitions.

        If ``file_column`` is set, add a column of that name with each row's source file path.
        """
        paths = [self.location] if files.exists(self.spark, self.location) else []
        df = self.spark.read.schema(self.schema).parquet(*paths)
        if file_column:
            df = df.withColumn(file_column, col("_metadata.file_path"))
        # Empty partition values are read back as null. The date is never null, so restore them.
        return df.withColumn("partition_date", coalesce("partition_date", lit("")))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without repartitioning, so that a backfill needs no shuffle or sort."""
        conformed = df.to(StructType.fromDDL(self.schema))
        with direct_writes(df.sparkSession):
            conformed.write.parquet(
                self.location, mode="append", partitionBy="partition_date"
            )

    def append_new(self, df: DataFrame, key: str) -> None:
        """Append only rows whose unique ``key`` is not in the table, making the load idempotent.

        Only existing keys within the incoming key range are read, which skips most files when
        keys increase over time.
        """
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        existing = (
            self.read()
            .filter(col(key).between(min_key, max_key))
            .select(key)
            .distinct()
        )
        # The join scatters dates across tasks. Rebalance to merge small dates and split large ones.
        self.append(
            df.join(existing, key, "left_anti").hint("rebalance", "partition_date")
        )
