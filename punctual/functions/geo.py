"""Great-circle distance and the cheap bounding box that guards it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used for stop matching, in kilometres.
EARTH_RADIUS_KM = 6367.0

# Half-widths of the latitude/longitude box tried before the exact distance.
BOX_DLAT = 0.002
BOX_DLON = 0.003


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres on a sphere of ``EARTH_RADIUS_KM``."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    lam1, lam2 = F.radians(lon1), F.radians(lon2)
    dphi = phi2 - phi1
    dlam = lam2 - lam1
    a = F.pow(F.sin(dphi / 2.0), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2.0), 2)
    return F.lit(EARTH_RADIUS_KM) * (F.lit(2.0) * F.asin(F.sqrt(a))) * F.lit(1000.0)


def in_box(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
           dlat: float = BOX_DLAT, dlon: float = BOX_DLON) -> Column:
    """True when two points differ by less than ``dlat`` / ``dlon`` degrees."""
    return (F.abs(lat1 - lat2) < F.lit(dlat)) & (F.abs(lon1 - lon2) < F.lit(dlon))


def grid_cell(value: Column, width: float) -> Column:
    """Integer cell index of a coordinate on a grid of ``width`` degrees."""
    return F.floor(value / F.lit(width)).cast("long")
