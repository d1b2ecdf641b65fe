"""Cutting lineage where a derived frame is read more than once.

A frame that feeds both an aggregate and a join back (prefix counts,
latest-earlier scans) would otherwise be recomputed from the source tables
in every branch. ``materialize`` writes it once as Parquet to the cluster's
reliable checkpoint folder (``spark.checkpoint.dir``) and reads it back, so
later stages start from stored data and a lost executor costs a re-read, not a
recomputation of the whole plan. Parquet takes a fraction of the room that
checkpointed rows do, later steps read only the columns that they use, and the
size of the files tells Spark which side of a join is small. Without a
checkpoint folder the frame is returned as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    folder = df.sparkSession.sparkContext.getCheckpointDir()
    if not folder:
        return df
    path = f"{folder.rstrip('/')}/frame-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
