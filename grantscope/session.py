"""Session settings the jobs rely on.

Cluster choice belongs to `spark-submit`; `build_session` only fills in the
settings the jobs need (UTC session zone, adaptive execution) where the caller
has not set them. Jobs that checkpoint or keep streaming state use the
folder named by `spark.checkpoint.dir`, which must be shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "grantscope", master: str | None = None, conf: dict | None = None
) -> SparkSession:
    """Get or create a session with the defaults above, overridden by `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
