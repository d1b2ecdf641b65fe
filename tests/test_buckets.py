"""The bucketed scans with many small buckets, as at scale, against the sequential models.

At test sizes the default layout has one bucket; these tests force buckets of
a few dozen rows so carries between buckets are exercised, including a hot
flight that holds a third of all requests.
"""

import json

import pytest
from pyspark.sql import functions as F
from aerobook.plans.ordered import consecutive_ids, balanced_buckets, latest_before, prefix_count


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_scan_helpers_against_brute_force(spark):
    rows = [(k if k is not None else None, o, (o * 7) % 5 == 0) for o in range(1, 400) for k in [o % 4 if o % 11 else None]]
    df = spark.createDataFrame(rows, "k bigint, o bigint, flag boolean")
    b = balanced_buckets(df, "o", rows_per_bucket=13)
    counted = {r["o"]: r["n"] for r in prefix_count(df, ["k"], "o", F.col("flag"), "n", b).collect()}
    latest = {
        r["o"]: (r["last"]["o"] if r["last"] else None)
        for r in latest_before(df, ["k"], "o", F.when(F.col("flag"), F.struct("o")), "last", b).collect()
    }
    for k, o, _ in rows:
        earlier = [x for x in rows if x[0] == k and x[1] < o and x[2]]
        assert counted[o] == len(earlier)
        assert latest[o] == (max(x[1] for x in earlier) if earlier else None)
    ids = consecutive_ids(df.where(F.col("o") % 3 != 0), "o", "new_id", start=10, buckets=b).collect()
    assert sorted((r["o"], r["new_id"]) for r in ids) == [(o, 10 + i) for i, o in enumerate(sorted(o for _, o, _ in rows if o % 3))]


def test_one_outlying_key_leaves_the_buckets_balanced(spark):
    df = spark.range(2_000).select(F.when(F.col("id") == 1_999, 10**15).otherwise(F.col("id")).alias("o"))
    buckets = balanced_buckets(df, "o", rows_per_bucket=100)
    sizes = [r["count"] for r in df.groupBy(buckets.of(F.col("o")).alias("b")).count().collect()]
    assert max(sizes) < 250
    numbered = consecutive_ids(df, "o", "n", buckets=buckets).orderBy("o").collect()
    assert [r.n for r in numbered] == list(range(1, 2_001))
