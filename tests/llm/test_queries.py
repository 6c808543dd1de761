"""Check query results on the sample corpus against reference implementations."""

import hashlib
import html
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bellwright.llm import queries, queries_sql
from bellwright.llm.corpus import read_corpus_table
from bellwright.llm.style_tree import extract_main_text
from tests.llm.corpora import documents
from tests.llm.test_secret_scan import reference_secret_scan
from tests.support import assert_same_table, collect_multiset, run_sql


def stored(site: str, table: str, key_col: str, value_col: str) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{site}/{table}.parquet", columns=[key_col, value_col])
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES_SQL),
        (queries.benchmark_overlaps, queries_sql.BENCHMARK_OVERLAPS_SQL),
        (queries.seen_passages, queries_sql.SEEN_PASSAGES_SQL),
    ],
    ids=["near_duplicates", "benchmark_overlaps", "seen_passages"],
)
def test_results_match_reference_sql(spark, sample_site, query, sql):
    assert_same_table(query(spark, sample_site).toArrow(), run_sql(sample_site, sql))


def test_secret_spans(spark, sample_site):
    texts = stored(sample_site, "documents", "doc_id", "text")
    for row in queries.secret_spans(spark, sample_site).collect():
        text = texts.pop(row.doc_id)
        spans, value_spans = reference_secret_scan(text), reference_secret_scan(
            text, assigned_group=2
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            map(serialized_spans.count, ("assign", "access", "hex"))
        )
        model_spans = set(re.findall(r"random:(\d+:\d+)", row.spans))
        assert re.sub(",random:[^,]*", "", row.spans) == serialized_spans
        assert model_spans >= set(re.findall(r"hex:(\d+:\d+)", serialized_spans))
        assert model_spans <= {f"{start}:{end}" for _, start, end in value_spans}
        assert sorted(
            re.findall(r"(?:assign|access|hex):[\d:]+", row.value_spans)
        ) == sorted(f"{kind}:{start}:{end}" for kind, start, end in value_spans)
    assert not texts


def test_page_texts(spark, sample_site):
    expected = {}
    for page_id, page in stored(sample_site, "pages", "page_id", "html").items():
        article = page[page.index("<article>") : page.index("</article>")]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", part)).split()
            for part in article.split("<p>")
        )
        expected[page_id] = "\n".join(" ".join(block) for block in blocks if block)
    rows = queries.extract_page_texts(spark, sample_site).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_style_tree_extracts_articles_without_semantic_tags(spark, data_dir):
    pages = read_corpus_table(spark, str(data_dir / "sf0.1"), "pages")
    generic_html = F.regexp_replace(
        "html", '<(/?)(nav|article|footer|div class="ad")>', "<$1div>"
    )
    generic_html = F.regexp_replace(
        F.regexp_replace(generic_html, "h1>", "p>"), "<a href", "<b title"
    )
    assert collect_multiset(
        extract_main_text(pages.withColumn("html", generic_html))
    ) == collect_multiset(extract_main_text(pages))


def test_packed_sequences(spark, sample_site):
    texts = stored(sample_site, "documents", "doc_id", "text")
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    chunks = queries.packed_sequences(spark, sample_site).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert len({chunk.sequence_id for chunk in chunks}) == -(-total_tokens // 4096)


def test_nearest_embeddings(spark, sample_site):
    vectors = stored(sample_site, "embeddings", "vec_id", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    expected = {
        (query_id, neighbor_id)
        for query_id in ids[ids % 20 == 0]
        for neighbor_id in ids[
            np.argsort(np.where(ids == query_id, np.inf, -matrix @ vectors[query_id]))[
                :20
            ]
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, sample_site).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.99 * len(
        expected
    )


def test_repeated_bytes(spark, sample_site):
    texts = {
        n: text.encode()
        for n, text in stored(sample_site, "documents", "doc_id", "text").items()
    }
    window_hashes = {
        doc_id: np.array(
            [hash(data[n : n + 400]) for n in range(len(data) - 399)], np.int64
        )
        for doc_id, data in texts.items()
    }
    distinct, counts = np.unique(
        np.concatenate(list(window_hashes.values())), return_counts=True
    )
    for row in queries.repeated_bytes(spark, sample_site).collect():
        data = np.frombuffer(texts.pop(row.doc_id), np.uint8)
        removed = np.zeros(len(data), bool)
        for start in np.flatnonzero(
            counts[np.searchsorted(distinct, window_hashes[row.doc_id])] > 1
        ):
            removed[start : start + 400] = True
        span_count = len(re.findall(b"\x01+", removed.tobytes()))
        assert row[1:] == (
            len(data),
            removed.sum(),
            span_count,
            hashlib.sha256(data[~removed]).hexdigest(),
        )
    assert not texts


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, sample_site, capsys):
    queries.conversation_digests(
        read_corpus_table(spark, sample_site, "conversations")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("query", [queries.secret_spans, queries.benchmark_overlaps])
def test_secret_and_benchmark_scans_need_no_python_workers(
    spark, sample_site, monkeypatch, query
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    assert len(query(spark, sample_site).collect()) > 0


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_spans,
        queries.near_duplicates,
        queries.toxicity_scores,
        queries.packed_sequences,
        queries.benchmark_overlaps,
        queries.repeated_bytes,
        queries.seen_passages,
    ],
)
def test_rows_are_preserved_when_all_text_is_null(spark, sample_site, tmp_path, query):
    inputs = {name: f"{sample_site}/{name}.parquet" for name in ("labels", "benchmark")}
    inputs["documents"] = str(tmp_path / "documents")
    documents(spark, [(doc_id, None) for doc_id in range(50)]).write.parquet(
        inputs["documents"]
    )
    assert sorted(row.doc_id for row in query(spark, inputs).collect()) == list(
        range(50)
    )
