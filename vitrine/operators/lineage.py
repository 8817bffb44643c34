"""Materialising intermediate results on reliable storage.

``materialized`` writes a frame to the session's checkpoint folder (the
shared folder named by ``spark.checkpoint.dir``) and returns a frame that
reads it back.  Used where a result feeds several branches of a plan or an
iteration, so it is computed once and a lost executor never forces the
lineage before it to be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine.session import scratch_root


def materialized(df: DataFrame) -> DataFrame:
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
