"""Session settings and output locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.aerobook.outputDir"


def build_session(master: str | None = None, app_name: str = "aerobook", **conf) -> SparkSession:
    """A session with adaptive execution, UTC time and no UI.

    On a cluster, leave ``master`` unset and let spark-submit choose.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.aerobook.outputDir``, else the warehouse."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or reuse a folder."""
    return f"{output_root(spark)}/aerobook/{job}/{uuid.uuid4().hex}"
