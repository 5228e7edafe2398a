"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every expression is slow for plans this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates several hundred classes, so the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "casedesk",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**OPTIONS, **(options or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
