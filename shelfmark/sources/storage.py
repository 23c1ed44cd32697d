"""Where jobs write: folders under the cluster's shared storage.

Jobs take their output folder as an argument.  When a caller has none, the
standard runs write under the folder the cluster names in
``spark.checkpoint.dir`` (shared by every executor), never under a path local
to one machine.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import checkpoint_dir


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the session's shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "shelfmark", *parts])


def write_counted(df: DataFrame, write: Callable[[DataFrameWriter], None]) -> int:
    """Write ``df`` and return its number of rows, counted by the tasks that
    write them."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")).write)
    return seen.get["rows"]


def finish_load(spark: SparkSession, root: str, load: str) -> None:
    """Record that the folder ``<root>/<load>`` is complete, which makes it the
    current one."""
    (spark.range(1).select(F.lit(load).alias("load"), F.current_timestamp().alias("finished"))
     .write.mode("append").parquet(f"{root}/loads"))


def current_load(spark: SparkSession, root: str) -> str:
    """Folder of the latest complete load below ``root``."""
    latest = (spark.read.schema("load string, finished timestamp").parquet(f"{root}/loads")
              .agg(F.max_by("load", "finished")).first()[0])
    return f"{root}/{latest}"


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the current table below ``root`` and read it back.

    Every run writes a folder of its own, which readers see once it is complete;
    an interrupted run leaves the earlier table in place.  Earlier folders are
    never deleted here; ``superseded_loads`` lists them.
    """
    load = uuid.uuid4().hex
    df.write.parquet(f"{root}/{load}")
    finish_load(df.sparkSession, root, load)
    return df.sparkSession.read.schema(df.schema).parquet(current_load(df.sparkSession, root))


def superseded_loads(spark: SparkSession, root: str) -> list[str]:
    """Folders of complete loads below ``root`` that a later one replaced.

    They keep what they held, such as readers' names that the current table no
    longer has, until the storage's owner deletes them.
    """
    current = current_load(spark, root)
    loads = spark.read.schema("load string, finished timestamp").parquet(f"{root}/loads").orderBy("finished").collect()
    return [f"{root}/{r.load}" for r in loads if f"{root}/{r.load}" != current]
