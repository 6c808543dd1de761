"""Read corpus tables and deduplicate their rows by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.llm.arrays import CHUNK_BYTES
from bellwright.sources.inputs import Inputs, table_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each batch is copied several times off-heap, and that memory is not released.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(CHUNK_BYTES * 9 // 10))


def read_corpus_table(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(inputs, table))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum ``content_col`` for each id.

    Only the ids are shuffled unless duplicates are found.
    """
    valid_df = df.where(F.col(id_col).isNotNull())
    id_counts_df = valid_df.groupBy(id_col).agg(F.count("*").alias("rows"))
    if id_counts_df.agg(F.max("rows")).first()[0] in (None, 1):
        return valid_df
    sort_key = F.struct(content_col, F.struct("*").cast("string"))
    deduplicated_df = valid_df.groupBy(id_col).agg(
        F.max_by(F.struct("*"), sort_key).alias("row")
    )
    return deduplicated_df.select("row.*")


def prepare_documents(docs_df: DataFrame) -> DataFrame:
    """Return one (``doc_id``, ``text``) row per document. Null text becomes an empty string."""
    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return deduplicate_by_id(texts_df)
