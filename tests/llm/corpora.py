"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that operators use internally, added to the input to test for name collisions.
CLASHING_NAMES = (
    "row rows count spans start end kept words part number bin shard site tree scores secrets"
    " label first digest component_id contaminated position code score rank"
).split()

# Null or blank text, a null id, a duplicate row, and an id with two texts (the max text is kept).
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (None, "no id"),
    (-4, "said twice"),
    (-4, "said twice"),
    (-5, "a lesser text"),
    (-5, "the greater text"),
]
EDGE_CASE_TEXTS = {
    -1: "",
    -2: "",
    -3: " \t\n",
    -4: "said twice",
    -5: "the greater text",
}


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions and the extra `CLASHING_NAMES` columns."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id BIGINT, text STRING")


def build_corpus_with_edge_cases(
    spark: SparkSession, texts: list[str]
) -> tuple[DataFrame, dict[int, str]]:
    """Return a DataFrame of ``texts`` plus the edge-case rows, and the expected text per id."""
    return documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), {
        **EDGE_CASE_TEXTS,
        **dict(enumerate(texts)),
    }


def words(rng: random.Random, count: int) -> list[str]:
    syllables = "ka lo mi ter sun vé añ ber 語 tion ol est".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    tokens = list(tokens)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return tokens
