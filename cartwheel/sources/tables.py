"""Reading the raw shop tables from a directory of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.schemas import RAW_TABLES, SCHEMAS


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


@dataclass(frozen=True)
class ShopTables:
    """Lazily-read handles on the raw tables under one directory.

    A table's files are listed once, so all uses of a handle see the same rows.
    """

    spark: SparkSession
    source: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            self.__dict__[name] = read_table(self.spark, self.source, name)
            return self.__dict__[name]
        raise AttributeError(name)

    def all(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in RAW_TABLES}
