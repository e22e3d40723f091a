"""Tests that each stage handles its injected bad records and clean documents pack unchanged."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    get_test_data_dir,
    read_test_rows,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillstream.llm.tokens import resolve_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_drops_or_redacts_bad_documents_and_packs_clean_ones(spark, tmp_path):
    english = (
        row["text"] for row in read_test_rows("documents") if row["lang"] == "en"
    )
    words = list(
        dict.fromkeys(word for word in " ".join(english).split() if word.isalpha())
    )
    clean_texts = [
        " ".join(words[start : start + 100]) for start in range(0, 1000, 100)
    ]
    clean_texts.append(" ".join(words[2000:6000]))
    benchmark_text = " ".join(words[1000:1020])
    filler_text = " ".join(words[1100:1200])
    texts = dict(enumerate(clean_texts)) | {
        20: None,
        21: "12 34 ?!",
        22: clean_texts[1],
        23: clean_texts[2] + " the end",
        24: f"{' '.join(words[1300:1900])} {benchmark_text}.",
        # Fake password for testing only.
        25: f"{filler_text} password=made-up-1234",
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": None,
            "n_chars": 0,
            "score": "clash",
        }
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist([*rows, rows[3]]), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    tokens_by_doc = defaultdict(list)
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += np.frombuffer(row.token_ids, "<u4").tolist()
    decode = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json")).decode
    expected = dict(enumerate(clean_texts)) | {25: f"{filler_text} password=<SECRET>"}
    assert {
        doc_id: decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == expected


def test_stages_accept_empty_input_and_preserve_schema(spark):
    empty_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, []))
    results = [
        stage(spark, empty_df, get_test_data_dir("sf0.001"))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])


def test_redaction_recomputes_n_chars(spark):
    # Fake secret for testing only.
    rows = [
        (1, "secret: made-up-value", None, None, 21),
        (None, None, None, None, None),
    ]
    redacted_df = corpus_pipeline.redact_secrets(
        spark, table(spark, DOCUMENTS_SCHEMA, rows), ""
    )
    assert collect_sorted(redacted_df) == [
        (1, "secret: <SECRET>", None, None, 16),
        rows[1],
    ]
