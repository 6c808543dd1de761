"""Text classification and clustering with MLlib, as operators that add one column."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwright.workspace import stage_and_count

# Smoothing applies to every hash bucket, used or not, so add-one would overwhelm a small class.
_SMOOTHING = 0.001

# K-means is fitted to a grid with this many cells per standard deviation.
_GRID_CELLS = 20
_SEED = 1


def classify_texts(df: DataFrame) -> DataFrame:
    """Classify each ``text`` with naive Bayes and add the label as ``predicted``.

    The model is trained on rows with a non-null ``label``; if there are none, predictions are null.
    Tokens are deduplicated per text so that a long, repetitive text cannot dominate the others.
    Feature hashing uses every token without having to collect a vocabulary.
    """
    tokens_expr = (
        r"array_distinct(regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+', 0))"
    )
    tokenized = df.selectExpr("*", f"{tokens_expr} AS _words")
    training_set = tokenized.where("label IS NOT NULL")
    if training_set.isEmpty():
        return df.selectExpr("*", "CAST(NULL AS STRING) AS predicted")
    indexer = StringIndexer(inputCol="label", outputCol="_label").fit(training_set)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="_words", outputCol="_features"),
            NaiveBayes(
                featuresCol="_features",
                labelCol="_label",
                predictionCol="_predicted",
                smoothing=_SMOOTHING,
            ),
            IndexToString(
                inputCol="_predicted", outputCol="predicted", labels=indexer.labels
            ),
        ]
    )
    model = pipeline.fit(indexer.transform(training_set))
    return model.transform(tokenized).select(*df.columns, "predicted")


def cluster_rows(
    df: DataFrame, features: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add ``cluster``, the index of the k-means centroid nearest to the standardized features.

    The model is trained on a weighted grid whose size does not grow with the number of rows.
    """
    stats_template = "struct(avg({0}), stddev_pop({0}), min({0}) < max({0}))"
    feature_stats = df.selectExpr(*map(stats_template.format, features)).first()
    scaled = F.array(
        *(
            (F.col(name) - mean) / stddev if has_variance and stddev else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(features, feature_stats)
        )
    )
    cell = F.transform(scaled, lambda value: F.rint(value * _GRID_CELLS) / _GRID_CELLS)
    grid, (cell_count,) = stage_and_count(
        df.groupBy(cell.alias("_point")).count(), "true"
    )
    if cell_count < 2:
        return df.withColumn("cluster", F.lit(0))
    model = KMeans(
        k=num_clusters,
        featuresCol="_point",
        weightCol="count",
        predictionCol="cluster",
        tol=0.01,
        seed=_SEED,
    ).fit(grid.withColumn("_point", array_to_vector("_point")))
    return model.transform(df.withColumn("_point", array_to_vector(scaled))).drop(
        "_point"
    )
