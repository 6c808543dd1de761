"""Avro schemas for the serialized logs, loaded from a schema registry export table."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from bellwright.model import SOURCES, STATE_SUBJECT

# Every task receives a copy of the schemas. Their number grows with releases, not data volume,
# so a table with more versions than this is treated as an error.
MAX_SCHEMAS = 10_000
