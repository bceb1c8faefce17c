"""Read GTFS feed directories (``<root>/<feed_dir>/<file>.txt``) into the raw schedule tables.

A multi-file CSV read binds columns by position, and feeds order or omit
columns freely, so each feed directory's file is read on its own, its header
names are trimmed, listed columns are typed by name (absent ones become
NULL) and the feeds are unioned by name.  Only empty fields are NULL; text
such as ``NA`` stays text.  The feed directories are listed through a
``binaryFile`` scan of paths only; their number is the number of schedule
releases, so the per-directory reads are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from punctual.schemas import RAW_TABLES, SCHEDULE_TABLES

_CSV = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "inferSchema": "false"}

# GTFS file stems and the raw table each one fills.
FEED_FILES = {"feed_info": "gtfs_feeds", **SCHEDULE_TABLES}


def feed_files(spark: SparkSession, root: str, stem: str) -> list[tuple[str, str]]:
    """(feed_dir, path) of every ``<stem>.txt`` one level below ``root``."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", f"{stem}.txt").load(f"{root.rstrip('/')}/*")
    paths = [r.path for r in listing.select("path").collect()]
    return sorted((p.rstrip("/").split("/")[-2], p) for p in paths)


def _read_one(spark: SparkSession, path: str, feed_dir: str, schema: StructType) -> DataFrame:
    # Stop times hold no free text, so their large files can be split at line ends.
    multi_line = "stop_sequence" not in schema.fieldNames()
    raw = spark.read.options(**_CSV).option("multiLine", multi_line).csv(path)
    names = [c.strip().lstrip("﻿").strip() for c in raw.columns]
    raw = raw.toDF(*names)
    cols = []
    for field in schema.fields:
        if field.name == "feed_dir":
            cols.append(F.lit(feed_dir).alias("feed_dir"))
        elif field.name in names:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_feed_table(spark: SparkSession, root: str, stem: str) -> DataFrame:
    """One raw schedule table (``stops``, ``routes``, ``trips``, ``stop_times`` or ``feed_info``)
    over every feed directory; a directory without the file contributes nothing."""
    schema = RAW_TABLES[FEED_FILES[stem]]
    frames = [_read_one(spark, path, feed_dir, schema) for feed_dir, path in feed_files(spark, root, stem)]
    if stem == "feed_info":
        # The manifest is the first row of each feed's feed_info.txt (one unsplit file each).
        frames = [f.limit(1) for f in frames]
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
