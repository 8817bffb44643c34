"""JDBC reader arguments are checked before any connection is attempted."""

import pytest

from vitrine.sources.jdbc import jdbc_query_scan
from vitrine.sources.tables import SourceTables


def test_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        jdbc_query_scan(spark, "jdbc:mysql://example.invalid/db", "SELECT 1 AS id",
                        partition_column="id", lower_bound=None, upper_bound=10)


def test_source_tables_needs_exactly_one_location(spark):
    with pytest.raises(ValueError):
        SourceTables(spark)
    with pytest.raises(ValueError):
        SourceTables(spark, base_dir="/data", jdbc_url="jdbc:mysql://example.invalid/db")
