"""Transit punctuality analytics on Spark.

The library turns raw vehicle GPS polls, weather readings and versioned GTFS
timetables into a star-schema warehouse of arrival delays, and offers the
reports, features and models built on top of it.

Layout:
    sources/    readers and writers for raw, staged and exported data
    functions/  column expressions (clock parsing, rounding, distance, labels)
    operators/  reusable DataFrame operators (upserts, keys, as-of join, ...)
    plans/      the domain transformations, DataFrames in and out
    streaming/  Structured Streaming versions of the loading jobs
    jobs/       runnable entry points that read a folder of tables
"""

__version__ = "0.1.0"
