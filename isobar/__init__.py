"""isobar: weather observation collection and versioned history on Spark.

The package matches a world city catalogue to airport city codes to choose
stations, turns raw weather API responses into flat observation rows (the
*delta* of a poll run), and merges each delta into a versioned history in which
corrected readings are kept as expired rows (a type-2 slowly changing
dimension).  Everything is expressed as DataFrame transformations so that
Catalyst plans the work and the same code runs on a laptop or a large cluster.

Sub-packages
------------
functions   column expressions (unit conversion, text formats, run ids)
sources     readers and parsers (JSON payloads, CSV history, delta lines, run log)
operators   stations, observations, merge, history views, quality and analytics
sinks       CSV export, delta archive, versioned publish, run log
plans       whole runs: one poll run, replays, folds of many runs
streaming   Structured Streaming ingest and live views
"""

__version__ = "0.1.0"
