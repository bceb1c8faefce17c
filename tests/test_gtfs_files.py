"""GTFS feed directories read back into the raw schedule tables, bound by header name."""

import os
import tempfile

import pandas as pd

from punctual.sources import gtfs
from punctual.sources.tables import read_raw


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _write_feeds(spark, root, table, stem, reorder_dir=None, drop_col=None):
    pdf = read_raw(spark, root, table).toPandas()
    out = tempfile.mkdtemp(prefix="gtfs-", dir="/tmp")
    for feed_dir, part in pdf.groupby("feed_dir"):
        body = part.drop(columns=["feed_dir"])
        if feed_dir == reorder_dir:
            body = body[list(reversed(body.columns))].rename(columns=lambda c: f" {c} ")
        if drop_col and feed_dir != reorder_dir:
            body = body.drop(columns=[drop_col])
        os.makedirs(f"{out}/{feed_dir}", exist_ok=True)
        for c in body.columns:
            if str(body[c].dtype).startswith(("Int", "int", "float")):
                body[c] = body[c].astype("object").where(body[c].notna(), None)
        body.to_csv(f"{out}/{feed_dir}/{stem}.txt", index=False, na_rep="")
    return out


def test_routes_bound_by_name_with_padded_reordered_header(spark, small_root):
    out = _write_feeds(spark, small_root, "gtfs_routes", "routes", reorder_dir="feed_20250307")
    got = gtfs.read_feed_table(spark, out, "routes")
    want = read_raw(spark, small_root, "gtfs_routes")
    assert _rows(got) == _rows(want)
    # Leading zeros of ids survive because every field is read as text first.
    assert got.where("route_id LIKE '0%'").count() == want.where("route_id LIKE '0%'").count()


def test_missing_column_becomes_null_and_manifest_takes_first_row(spark, small_root):
    out = _write_feeds(spark, small_root, "gtfs_stops", "stops", reorder_dir="feed_20250224", drop_col="wheelchair_boarding")
    got = gtfs.read_feed_table(spark, out, "stops")
    assert got.where("feed_dir <> 'feed_20250224' AND wheelchair_boarding IS NOT NULL").count() == 0
    assert got.count() == read_raw(spark, small_root, "gtfs_stops").count()
    # A made-up manifest with two rows: only the first one counts.
    os.makedirs(f"{out}/feed_x", exist_ok=True)
    pd.DataFrame({"feed_version": ["v1", "v2"], "feed_start_date": ["20250101", "20250201"],
                  "feed_end_date": ["20250131", "20250228"]}).to_csv(f"{out}/feed_x/feed_info.txt", index=False)
    manifests = gtfs.read_feed_table(spark, out, "feed_info").collect()
    assert [(r.feed_dir, r.feed_version) for r in manifests] == [("feed_x", "v1")]
