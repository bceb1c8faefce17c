"""Keyed merges of DataFrames (the warehouse's upserts).

A merge is a full outer join on the key with presence flags, so a matched
row takes the source's value even when that value is NULL (``coalesce``
would keep the old one), rows only in the target stay, and rows only in the
source are inserted.  Every merge is idempotent: merging the same source
again yields the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_T, _S = "_in_target", "_in_source"


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
    insert_defaults: dict[str, Callable[[], Column]] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    For a key in both, columns in ``update_cols`` (default: every non-key
    column of the source) take the source value, NULL included, and the other
    columns keep the target value.  Keys only in the source are inserted;
    ``insert_defaults`` gives expressions (over the source's columns) for
    target columns the source lacks, such as a new surrogate id.
    """
    cols = [c for c in target.columns]
    non_key = [c for c in cols if c not in keys]
    updates = set(update_cols if update_cols is not None else [c for c in source.columns if c not in keys])
    defaults = insert_defaults or {}

    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias(_T))
    src_cols = [c for c in source.columns]
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in src_cols], F.lit(True).alias(_S))
    cond = [t[f"t_{k}"] == s[f"s_{k}"] for k in keys]
    joined = t.join(s, cond, "full_outer")

    in_t = F.coalesce(F.col(_T), F.lit(False))
    in_s = F.coalesce(F.col(_S), F.lit(False))
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
            continue
        if c in src_cols:
            new_val = F.col(f"s_{c}")
        elif c in defaults:
            new_val = defaults[c]()
        else:
            new_val = F.lit(None)
        if c in updates and c in src_cols:
            val = F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            val = F.when(in_t, F.col(f"t_{c}")).otherwise(new_val)
        out.append(val.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def insert_missing(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add rows whose key the target lacks; existing rows are untouched."""
    fresh = rows.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert_weather(dim: DataFrame, rows: DataFrame) -> DataFrame:
    """Hourly weather merge: a known hour takes only temp, rain and condition from the source."""
    return upsert(dim, rows, ["timestamp"], ["temp", "rain", "condition"])


# Columns an arrival fact takes from a newer computation; id, route and vehicle stay.
FACT_UPDATE_COLUMNS = ["delay_seconds", "actual_time", "time_minute", "weather_hour", "lat", "lon", "status"]


def upsert_facts(facts: DataFrame, rows: DataFrame) -> DataFrame:
    """Fact merge on (trip, stop, scheduled time); new keys get their hashed id."""
    from punctual.operators.keys import hashed_key

    return upsert(
        facts,
        rows,
        ["trip_id", "stop_id", "scheduled_time"],
        FACT_UPDATE_COLUMNS,
        {"id": lambda: hashed_key(F.col("s_trip_id"), F.col("s_stop_id"), F.col("s_scheduled_time"))},
    )
