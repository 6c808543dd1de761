"""Alarm state processing on Spark: derive effective states and reports from keyed changelogs."""

__version__ = "0.1.0"
