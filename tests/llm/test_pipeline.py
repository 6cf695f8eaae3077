"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np

import corpus_pipeline
from jobmetrics.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from jobmetrics.llm.word_cache import load_tokenizer
from jobmetrics.sources.outputs import read_output
from jobmetrics.sources.tables import read_table
from jobmetrics.sources.workspace import materialize, get_shared_folder
from tests.llm.corpora import documents, sample_rows


def test_each_stage_filters_bad_documents_and_retains_clean_ones(
    spark, larger_sample_data
):
    sample = sample_rows(larger_sample_data, "documents")
    clean_ids = {
        row["doc_id"]
        for row in sample_rows(larger_sample_data, "labels")
        if row["quality"]
    }
    text = next(
        r["text"] for r in sample if r["doc_id"] in clean_ids and r["n_chars"] > 3000
    )
    words, rng = text.split()[::-1], random.Random(0)
    original = " ".join(words)
    # Synthetic test documents. The corrupted one uses a type of noise present in the labeled data.
    synthetic = [
        (-1, None),
        (-2, "Это совсем другой язык, которого никто не учил"),
        (-3, " ".join(word + 3 * rng.choice("$%&*#") for word in words)),
        (-4, original),
        *[(-6, f"{original}\n")] * 2,
        (-5, " ".join(words[3:])),
    ]
    docs = documents(
        spark, [(r["doc_id"], r["text"], r["lang"]) for r in sample] + synthetic
    )
    *filters, (_, pack) = corpus_pipeline.STAGES

    expected_by_stage = [[-6, -6, -5, -4, -3], [-6, -6, -5, -4], [-6, -5], [-6]]
    for index, ((_, stage), expected) in enumerate(
        zip(filters, expected_by_stage, strict=True)
    ):
        filtered = materialize(stage(spark, docs, larger_sample_data))
        assert filtered.dtypes == docs.dtypes
        ids = sorted(row.doc_id for row in filtered.select("doc_id").collect())
        assert [doc_id for doc_id in ids if doc_id < 0] == expected
        assert len(clean_ids.intersection(ids)) >= (0.98 if index < 2 else 0.85) * len(
            clean_ids
        )
        docs = filtered

    pieces = pack(spark, docs, larger_sample_data).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.piece == 0) == ids
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


def test_cli_writes_all_tokens_of_retained_documents(spark, sample_data, output_dir):
    corpus_pipeline.main([sample_data, output_dir, "--shards", "3"])
    sequences = read_output(spark, f"{output_dir}/sequences").collect()
    assert {row.shard for row in sequences} == {0, 1, 2}

    texts = {
        row["doc_id"]: row["text"] for row in sample_rows(sample_data, "documents")
    }
    retained = [
        texts[doc_id]
        for doc_id in {doc_id for row in sequences for doc_id in row.doc_ids}
    ]
    assert len(texts) / 2 < len(retained) < len(texts)
    encodings = load_tokenizer(PACKING_TOKENIZER).encode_batch(
        retained, add_special_tokens=False
    )
    expected = [
        token for encoding in encodings for token in (*encoding.ids, END_OF_DOCUMENT)
    ]
    actual = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert sorted(actual.tolist()) == sorted(expected)


def test_empty_corpus_returns_empty_result_and_cleans_up_intermediates(
    spark, sample_data
):
    scratch_dir = Path(urlparse(get_shared_folder(spark)).path, "jobmetrics")
    existing_paths = set(scratch_dir.glob("*"))
    tables = {
        "documents": documents(spark, []),
        "labels": read_table(spark, sample_data, "labels"),
    }
    assert corpus_pipeline.run(spark, tables).collect() == []
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1
