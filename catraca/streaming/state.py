"""Running streams whose keyed state lies on the executors' disks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition's store takes several MB of disk before it holds anything.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session's settings while a stream starts; it keeps those it started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def catch_up(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all that has arrived and stop. State is kept in RocksDB, so it may be much larger than memory."""
    with _settings(spark, _STORE):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def watch(reader: DataStreamReader, path: str) -> DataFrame:
    """The Parquet table at ``path`` as a stream, whether it is a folder or a single file.

    The source lists folders only, or what matches a pattern; the pattern here matches nothing but ``path``.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
