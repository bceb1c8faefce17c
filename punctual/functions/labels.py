"""Readable labels derived from codes and measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# GTFS route_type codes and their names; any other code (or NULL) is "Other".
ROUTE_TYPES = {0: "Tram", 1: "Metro", 2: "Rail", 3: "Bus", 4: "Ferry", 11: "Trolleybus", 109: "Suburban Railway"}

# GTFS location_type codes and their names; NULL means 0, any other code is "Unknown".
LOCATION_TYPES = {0: "Stop", 1: "Station", 2: "Entrance/Exit", 3: "Generic Node", 4: "Boarding Area"}

# Weekday labels, Monday = 0.
WEEKDAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Parts of the day in report order, with their [start, end) hours; the rest is Night.
PARTS_OF_DAY = [("Morning", 5, 12), ("Afternoon", 12, 17), ("Evening", 17, 21), ("Night", None, None)]

# Condition words that make an hour rainy, matched case-insensitively.
RAINY_WORDS = ["rain", "drizzle", "thunderstorm"]


def _code_map(code: Column, mapping: dict, default: str) -> Column:
    expr = None
    for key, label in mapping.items():
        expr = (F.when(code == key, label) if expr is None else expr.when(code == key, label))
    return expr.otherwise(default)


def route_type_label(route_type: Column) -> Column:
    return _code_map(route_type, ROUTE_TYPES, "Other")


def location_type_label(location_type: Column) -> Column:
    return _code_map(F.coalesce(location_type, F.lit(0)), LOCATION_TYPES, "Unknown")


def part_of_day(hour: Column) -> Column:
    expr = None
    for label, start, end in PARTS_OF_DAY[:-1]:
        cond = (hour >= start) & (hour < end)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(PARTS_OF_DAY[-1][0])


def weather_category(rain: Column, condition: Column, cloudiness: Column) -> Column:
    """Rainy when it rains or the condition names rain; else Sunny under 20% cloud; else Cloudy."""
    cond_lower = F.lower(condition)
    rainy_word = None
    for word in RAINY_WORDS:
        hit = F.coalesce(cond_lower.contains(word), F.lit(False))
        rainy_word = hit if rainy_word is None else (rainy_word | hit)
    rainy = F.coalesce(rain > 0, F.lit(False)) | rainy_word
    sunny = F.coalesce(cloudiness < 20, F.lit(False))
    return F.when(rainy, "Rainy").when(sunny, "Sunny").otherwise("Cloudy")


def weekday_label(weekday: Column) -> Column:
    return _code_map(weekday, dict(enumerate(WEEKDAY_LABELS)), None)
