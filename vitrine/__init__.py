"""vitrine: online-presence reporting for franchise networks, on Apache Spark.

The library turns operational extracts (listing profiles, reviews, linked social
pages, daily ratings and daily Google profile traffic) into dated per-shop
snapshots, joins that history into shop-period detail, places each shop in a
reputation zone and produces per-period KPI tables.  Everything is expressed
as DataFrame functions so that Catalyst plans the work and it scales out.

Layout
------
functions/  Column helpers (dates, rounding, presence flags, zones, labels)
sources/    Readers: Parquet tables with declared schemas, JDBC, snapshots
sinks/      Writers: partitioned append, replace-period, create table, CSV
operators/  Reusable relational building blocks (latest version, ranking,
            exact selection, connected components)
plans/      The queries: snapshots, report, reviews, traffic, history, quality
jobs/       Runnable jobs that read, transform and write (with a CLI)
streaming/  Structured Streaming versions of the feeds
models/     Spark ML models over the same features
"""

__version__ = "0.1.0"
