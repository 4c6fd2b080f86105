"""End-to-end corpus pipeline tests on synthetic documents, with a test case injected for each stage."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from plotveil.llm.frames import create_local_df
from plotveil.llm.queries import END_OF_TEXT_ID, TOKENIZER_FILE
from plotveil.llm.tokens import TOKEN_ID_DTYPE
from plotveil.storage import materialize
from tests.llm.support import (
    conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)

_chance = random.Random(0)
PASSAGE = generate_text(_chance, 60)
ITEM = generate_text(_chance, 30)
CLEAN_DOCS = {
    doc_id: generate_text(_chance, _chance.randint(20, 400)) for doc_id in range(60)
}
# "snarfle" is a made-up placeholder for a toxic term.
TOXIC_DOCS = {
    doc_id: f"snarfle {generate_text(_chance, 80)} snarfle"
    for doc_id in range(100, 120)
}
LONG_TEXT = generate_text(_chance, 200_000)
INJECTED_DOCS = {
    200: CLEAN_DOCS[3],
    201: CLEAN_DOCS[4].replace(" ", "\n").replace("b", "B"),
    202: f"first:{PASSAGE}|{generate_text(_chance, 99)}",
    203: f"second;{PASSAGE}.",
    204: f"{generate_text(_chance, 50)} {ITEM}",
    205: None,
    206: "",
    207: f"{LONG_TEXT}<{PASSAGE}>",
    208: f"{LONG_TEXT}<{PASSAGE}>",
    None: "without an id",
}
EXPECTED_DOCS = CLEAN_DOCS | {
    doc_id: INJECTED_DOCS[doc_id] for doc_id in (202, 205, None)
}
EXPECTED_DOCS |= {203: "second;.", 207: f"{LONG_TEXT}<>"}


def write_corpus(spark, output_dir, docs):
    rows = [(doc_id, text, text and len(text) or None) for doc_id, text in docs]
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id, _ in docs[:75]]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, n_chars long")
    tables = {
        "documents": add_conflicting_columns(docs_df),
        "labels": create_local_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    docs = [
        *CLEAN_DOCS.items(),
        *TOXIC_DOCS.items(),
        *INJECTED_DOCS.items(),
        (7, CLEAN_DOCS[7]),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs)


def test_each_stage_removes_only_expected_documents(spark, corpus):
    input_df = docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus))
        removed_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids.append(sorted(row.doc_id for row in removed_df.collect()))
        assert docs_df.dtypes == input_df.dtypes
    assert removed_ids == [list(TOXIC_DOCS), [7, 200, 201, 206, 208], [], [204]]
    rows = docs_df.collect()
    assert {
        row.doc_id: row.text for row in rows
    } == EXPECTED_DOCS and conflicting_columns_preserved(rows)
    assert all(row.n_chars == (row.text and len(row.text)) for row in rows)


def test_packed_chunks_decode_to_retained_documents(spark, corpus, tokenizer_folder):
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/{TOKENIZER_FILE}")
    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, corpus).orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        )
    assert {token_ids[-1] for token_ids in tokens_by_doc.values()} == {END_OF_TEXT_ID}
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert texts == {doc_id: text or "" for doc_id, text in EXPECTED_DOCS.items()}


def test_empty_corpus_yields_no_chunks(spark, tmp_path, tokenizer_folder):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
