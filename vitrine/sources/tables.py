"""Read the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table of ``base_dir`` with its declared schema.

    Declared types are enforced (no inference), so filters and column
    pruning reach the Parquet scan and types never drift between runs.
    """
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(table_path(base_dir, name))


class SourceTables:
    """Lazy access to the source tables, by attribute name.

    Tables are Parquet files or folders ``<base_dir>/<name>.parquet``; or,
    with ``database``, catalog tables ``<database>.<name>`` (for example
    bucketed history tables, whose joins then need no shuffle); or, with
    ``jdbc_url``, tables of a relational database read by the executors
    (``jdbc_properties`` holds user, password, driver).  Columns are always
    projected to the declared schema; over JDBC the declared types are also
    forced with ``customSchema``.  Case- and accent-insensitive label filters
    are not pushed into JDBC queries, so a large remote table is best
    pre-filtered with ``sources.jdbc.jdbc_query_scan``.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 database: str | None = None, jdbc_url: str | None = None,
                 jdbc_properties: dict | None = None):
        if sum(x is not None for x in (base_dir, database, jdbc_url)) != 1:
            raise ValueError("give exactly one of base_dir, database and jdbc_url")
        self.spark = spark
        self.base_dir = base_dir
        self.database = database
        self.jdbc_url = jdbc_url
        self.jdbc_properties = jdbc_properties or {}
        self._frames: dict[str, DataFrame] = {}

    def replaced(self, **frames: DataFrame) -> SourceTables:
        """These tables with others in place of those named."""
        self._frames |= {name: frame.select(*schemas.column_names(schemas.INPUT_SCHEMAS[name]))
                         for name, frame in frames.items()}
        return self

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.INPUT_SCHEMAS:
            raise AttributeError(name)
        # One relation per table: a table used twice in a plan is scanned by
        # the same relation, so its exchanges can be reused.
        if name not in self._frames:
            ddl = schemas.INPUT_SCHEMAS[name]
            if self.database is not None:
                frame = (self.spark.table(f"{self.database}.{name}")
                         .select(*schemas.column_names(ddl)))
            elif self.jdbc_url is not None:
                from vitrine.sources.jdbc import jdbc_table_scan

                frame = jdbc_table_scan(self.spark, self.jdbc_url, name, self.jdbc_properties,
                                        custom_schema=ddl).select(*schemas.column_names(ddl))
            else:
                frame = read_table(self.spark, self.base_dir, name)
            self._frames[name] = frame
        return self._frames[name]
