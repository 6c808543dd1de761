"""Benchmark contamination detection using a prefix-filtered set join in Spark SQL.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A matching
document must contain all of them, so the prefix filter only needs the rarest shingle as the join
key. Candidate pairs are pruned by length and positional filters, then verified word by word. The
corpus is scanned once and full document texts are never shuffled.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.functions.barrier import pushdown_barrier
from bellwright.llm.corpus import prepare_documents, deduplicate_by_id
from bellwright.llm.staging import Staged

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Size of the Bloom filter over benchmark shingles, in 64-bit words; also caps the broadcast row
# count. Sized for five million shingles. Exceeding that only raises the false positive rate.
_FILTER_WORDS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A
    window is ``window_words`` consecutive words of an item, or all words of a shorter item. A
    document word counts as a hit if a matching window covers it. ``item_ids`` lists the items with
    a matching window. A document is contaminated if it has any hits and they make up at least
    ``min_hit_percent`` of its words. ``shingle_words`` only affects performance.

    Null and empty texts have no words, and long texts are not truncated. Documents are
    deduplicated as in `deduplicate_by_id`. Rows sharing an ``item_id`` all contribute windows to
    that item; an item with a null id produces hits but is not listed. Other columns are ignored.
    If the benchmark is empty, no document is contaminated.
    """
    shingle_words = min(shingle_words, window_words)
    window_shingles = Staged.of(
        _window_shingles(benchmark, window_words, shingle_words)
    ).rows
    postings = _build_postings(
        prepare_documents(docs), window_shingles, window_words, shingle_words
    )
    postings = Staged.of(postings).rows
    candidates = postings.where("context IS NOT NULL")
    prefixes = Staged.of(_rarest_shingles(window_shingles, candidates))
    hits = (
        prefixes.joined_to(candidates, "shingle", spread_by="doc_id")
        .withColumn("start", F.expr("position - offset"))
        .where("n_words >= size(words)")
        .where("start BETWEEN context_start AND n_words - size(words)")
        .where(
            "slice(context, greatest(start - context_start, 0) + 1, size(words)) = words"
        )
        .selectExpr(
            "doc_id", "item_id", "sequence(start, start + size(words) - 1) AS positions"
        )
    )
    doc_lengths = postings.where("position = 0").select("doc_id", "n_words")
    return (
        doc_lengths.unionByName(hits, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.expr("bigint(max(n_words)) AS n_words"),
            F.expr(
                "bigint(size(array_distinct(flatten(collect_set(positions))))) AS n_hit"
            ),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
        .selectExpr(
            "*",
            f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    contaminated_ids = (
        find_contamination(docs, benchmark, **options)
        .where("contaminated")
        .select("doc_id")
    )
    return Staged.of(contaminated_ids).without(deduplicate_by_id(docs), "doc_id")


def _words() -> Column:
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return pushdown_barrier(
        F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words")
    )


def _shingle_hash(position_col: str, max_words: int) -> Column:
    """Hash ``width`` consecutive ``words``, starting at the index in ``position_col``."""
    word_exprs = (
        f"if({n} < width, get(words, {position_col} + {n}), NULL)"
        for n in range(max_words)
    )
    return F.expr(f"xxhash64({', '.join(word_exprs)}) AS shingle")


def _window_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per ``shingle`` of each window's ``words``, with ``offset`` and ``width``."""
    starts_expr = f"sequence(1, greatest(size(words) - {window_words}, 0) + 1)"
    return (
        benchmark.select("item_id", _words())
        .where("size(words) > 0")
        .selectExpr("*", f"explode({starts_expr}) AS start")
        .selectExpr("item_id", f"slice(words, start, {window_words}) AS words")
        .selectExpr("*", f"least(size(words), {shingle_words}) AS width")
        .selectExpr("*", "explode(sequence(0, size(words) - width)) AS offset")
        .select("*", _shingle_hash("offset", shingle_words))
    )


def _build_postings(
    docs: DataFrame, window_shingles: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return document positions that may match a benchmark shingle, with surrounding ``context``.

    Position 0 is always emitted to record the document length, with a null context if it fails
    the Bloom filter.
    """
    slot = F.expr(f"pmod(shingle, {_FILTER_WORDS}) AS slot")
    bitmask = " | ".join(
        f"shiftleft(1L, int((shingle >> {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom_filter = window_shingles.groupBy(slot).agg(
        F.expr(f"bit_or({bitmask}) AS known")
    )
    # Items shorter than a shingle need smaller widths. At most `shingle_words` are collected.
    widths = window_shingles.agg(F.collect_set("width")).first()[0] or [shingle_words]
    margin = f"if(width < {shingle_words}, 0, {window_words - shingle_words})"
    return (
        docs.select("doc_id", _words())
        .withColumn("width", F.explode(F.lit(sorted(widths))))
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - width, 0))) AS position"
        )
        .select("*", _shingle_hash("position", shingle_words))
        .select("*", slot)
        .join(F.broadcast(bloom_filter), "slot", "left")
        .selectExpr(
            "*", f"size(words) >= width AND (~known & ({bitmask})) = 0 AS passes"
        )
        .where("passes OR position = 0")
        .selectExpr("*", f"greatest(position - {margin}, 0) AS context_start")
        .selectExpr(
            "doc_id",
            "size(words) AS n_words",
            "position",
            "shingle",
            "context_start",
            f"if(passes, slice(words, context_start + 1, width + 2 * {margin}), NULL) AS context",
        )
    )


def _rarest_shingles(window_shingles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each window's rarest shingle, dropping windows with a shingle not in the corpus."""
    frequencies = Staged.of(
        candidates.groupBy("shingle").agg(F.count("*").alias("frequency"))
    )
    return (
        frequencies.joined_to(window_shingles, "shingle", "left", spread_by="words")
        .groupBy("item_id", "words")
        .agg(
            F.expr(
                "min(struct(coalesce(frequency, 0) AS frequency, shingle, offset)) AS rarest"
            )
        )
        .where("rarest.frequency > 0")
        .select("item_id", "words", "rarest.shingle", "rarest.offset")
    )
