"""Alarm name normalization for comparison."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalize_name(name_col: str) -> Column:
    """Trim a name, normalize it to Unicode NFC and lowercase it."""

    # Spark has no built-in Unicode normalization.
    @F.pandas_udf(StringType())
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return normalize_udf(F.trim(name_col))
