"""pitlane: a Spark-native pipeline for motorsport results served as nested JSON.

The library turns a log of HTTP responses from a results web service into flat,
typed tables (season calendars, race results, qualifying, driver and constructor
standings), keeps them current incrementally, consolidates earlier CSV exports,
and publishes CSV files.  Everything is expressed as DataFrame plans so that a
cluster can run it over the full response log.
"""

__version__ = "0.1.0"
