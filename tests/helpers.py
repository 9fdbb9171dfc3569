"""Builders shared by the tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from salesmatch.plans.feeds import Feeds
from salesmatch.sources.feeds import FEEDS
from tests.conftest import landing


def write_feeds(
    spark: SparkSession, feeds: dict[str, list[str]], folder: str, validate: bool = True
) -> Feeds:
    """Write each feed's lines as a landing table under ``folder``."""
    first = 1
    for name in FEEDS:
        lines = feeds.get(name, [])
        landing(spark, lines, src_file=f"{name}/day1.csv", first_id=first).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
        first += 1000
    return Feeds.in_folder(spark, folder, validate=validate)


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """``conf`` set on the session for the duration of the block."""
    saved = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
