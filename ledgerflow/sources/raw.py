"""Reading the raw banking tables with their declared schemas.

A raw table is read through an explicit column list and types. A column
that is missing from the files, or stored with a type that cannot be read
as declared, fails the job instead of turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from ledgerflow.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored files do not carry a declared column with a readable type."""


def _readable(stored, declared) -> bool:
    if stored == declared:
        return True
    # Timestamps must be stored without a zone; anything else (narrowing,
    # string to number, zoned timestamps) is refused.
    if isinstance(declared, TimestampNTZType):
        return isinstance(stored, TimestampNTZType)
    if isinstance(declared, DecimalType) and isinstance(stored, DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    return False


def check_schema(stored: StructType, declared: StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is readable."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif not _readable(stored_types[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read files at ``path`` with the declared ``schema`` after validating it.

    Only the file footers are inspected for validation; the scan itself uses
    the declared schema, so column pruning and filter push-down still apply.
    """
    stored = spark.read.format(fmt).load(path).schema
    check_schema(stored, schema, path)
    return spark.read.format(fmt).schema(schema).load(path)


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a headed CSV seed; an empty field is NULL, a malformed row fails the job."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


class RawSources:
    """The raw tables of one landing folder: ``<base>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(f"unknown raw table {name!r}")
        if name not in self._cache:
            self._cache[name] = read_declared(self.spark, self.path(name), RAW_SCHEMAS[name], self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def first_key_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: stored rows, distinct non-NULL first keys and NULL first keys."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col(key)).alias("distinct_first_keys"),
        F.count_if(F.col(key).isNull()).alias("null_first_keys"),
    )


class CatalogSources(RawSources):
    """The raw tables as catalog tables or views: ``<database>.<name>`` (or ``<name>``).

    The stored schema is validated exactly as for files, then the declared
    columns are selected, so a missing or mistyped column fails the job.
    """

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def table(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(f"unknown raw table {name!r}")
        if name not in self._cache:
            stored = self.spark.table(self.path(name))
            check_schema(stored.schema, RAW_SCHEMAS[name], self.path(name))
            self._cache[name] = stored.select(*RAW_SCHEMAS[name].fieldNames())
        return self._cache[name]
