"""SparkSession builders with settings tuned for these jobs. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let a task write its few tree or split partitions concurrently, instead of sorting wide rows by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Searches and streaming jobs repeatedly run the same few hundred query plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, which plans over many columns can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is not set, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("sigsieve").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of `spark` overridden by `settings`. The original session is unaffected."""
    session = spark.newSession()
    inherited = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in (inherited | dict(settings)).items():
        session.conf.set(name, value)
    return session


def small_files_session(spark: SparkSession) -> SparkSession:
    """Return a clone of `spark` whose scans pack hundreds of small files into a task, instead of the default 32.

    Each scoring task calls a Python worker and writes one file per tree, which costs far more than opening a file.
    """
    return clone_session(spark, {"spark.sql.files.openCostInBytes": "256k"})


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a clone of `spark` with case-sensitive column names."""
    return clone_session(spark, {"spark.sql.caseSensitive": "true"})


def partitioned_write_session(spark: SparkSession) -> SparkSession:
    """Return a clone of `spark` tuned to score wide event rows and write them partitioned by tree without a sort."""
    config_keys = (
        "spark.sql.maxConcurrentOutputFileWriters",
        "spark.sql.codegen.hugeMethodLimit",
    )
    return clone_session(spark, {name: DEFAULT_SETTINGS[name] for name in config_keys})
