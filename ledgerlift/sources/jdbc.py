"""Read the accounting database's tables and write staging tables over JDBC.

Reads are split into ``partitions`` range queries on a numeric column (the entry number,
or a numeric surrogate the database exposes), so each executor task pulls one slice;
the declared schema is then applied, so downstream operators see the same types as
with Parquet extracts. Filters and column selections issued afterwards are pushed into
the generated SQL where the dialect allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.schemas import TABLE_SCHEMAS


def read_jdbc_table(spark: SparkSession, url: str, source_table: str, name: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, partitions: int = 1, fetch_size: int = 10000) -> DataFrame:
    """Scan ``source_table`` (e.g. the ledger entries table) as table ``name`` with its declared schema."""
    options = {"fetchsize": str(fetch_size), **properties}
    if partition_column and partitions > 1:
        df = spark.read.jdbc(url, source_table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=partitions, properties=options)
    else:
        df = spark.read.jdbc(url, source_table, properties=options)
    schema = TABLE_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc_table(df: DataFrame, url: str, target_table: str, properties: dict[str, str],
                     mode: str = "append", batch_size: int = 1000, max_connections: int | None = None) -> None:
    """Write rows to a database table; ``max_connections`` caps concurrent writers."""
    out = df.coalesce(max_connections) if max_connections else df
    out.write.jdbc(url, target_table, mode=mode, properties={"batchsize": str(batch_size), **properties})
