"""CLI tests that run in the shared Spark session. All texts and credentials are synthetic."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bellwright.llm.cli import JOBS, main

TEXTS = ["red green blue é", "red green blue è", "password=made.up.value"]
CORPUS = {
    "documents": {"doc_id": [0, 1, 2], "text": TEXTS},
    "labels": {"doc_id": [0, 1], "rude": [0, 0]},
    "benchmark": {"item_id": [0], "text": ["green blue"]},
    "pages": {
        "page_id": [2],
        "url": ["http://a.example/"],
        "html": [f"<p>{TEXTS[2]}<nav>Home"],
    },
    "conversations": {"conv_id": [0], "turn": [0], "role": ["bot"], "text": ["hi"]},
    "embeddings": {"vec_id": [0, 1], "embedding": [[1.0, 0.0], [0.0, 1.0]]},
    "queries": {"vec_id": [9], "embedding": [[1.0, 2.0]]},
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the corpus and reads its output from ``tmp_path / job``."""
    for name, columns in CORPUS.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    def run_job(job: str, *options: str):
        main([job, "--input", str(tmp_path), "--output", str(tmp_path / job), *options])
        return spark.read.parquet(str(tmp_path / job))

    return run_job


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("drop_toxic --categories rude --reject rude", "doc_id", [0, 1, 2]),
        ("drop_contaminated", "doc_id", [2]),
        ("remove_seen_passages --window-words 3", "text", [TEXTS[2], TEXTS[0], "è"]),
        ("remove_repeats --min-bytes 12", "text", [TEXTS[2], "\ufffd", "\ufffd"]),
        ("list_repeats --min-bytes 12", "length", [16, 16]),
        ("format_chats --loss-roles bot", "loss_spans", [[(15, 17)]]),
        ("search --neighbours 1", "vec_id", [1]),
    ],
)
def test_jobs_apply_options_and_write_output(run, command, column, expected):
    assert sorted(row[column] for row in run(*command.split()).collect()) == expected


def test_unigram_shingles_deduplicate_reordered_words(run, tmp_path):
    path = tmp_path / "reordered.parquet"
    pq.write_table(
        pa.table({"doc_id": [0, 1, 2], "text": ["a b c", "c b a", "a x y"]}), path
    )
    deduplicated = run(
        "drop_near_duplicates", "--documents", str(path), "--shingle-words", "1"
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 2]


def test_jobs_can_be_chained_via_documents_option(run, tmp_path):
    run("extract_text")
    redacted = run("redact_secrets", "--documents", str(tmp_path / "extract_text"))
    assert redacted.select("doc_id", "text").collect() == [(2, "password=<SECRET>")]
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    options = ["--tokenizer", str(tokenizer_path), "--end-id", "2", "--window", "4"]
    chunks = run(
        "pack", "--documents", str(tmp_path / "redact_secrets"), *options
    ).collect()
    assert sum(chunk.length for chunk in chunks) == chunks[0].doc_tokens
    assert max(chunk.length for chunk in chunks) == 4


def test_rejects_existing_output_path(run, tmp_path):
    (tmp_path / "format_chats").mkdir()
    with pytest.raises(SystemExit) as exc_info:
        run("format_chats")
    assert exc_info.value.code == 2


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0
    assert job in capsys.readouterr().out
