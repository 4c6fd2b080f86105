"""Test the built-in queries on the sample corpus against independent reference results."""

import html
import re
import zlib
from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from plotveil.llm import queries, queries_sql
from plotveil.llm.__main__ import main
from plotveil.llm.extraction.main_text import fit_extractor, predict_main_texts
from tests.llm import brute_force
from tests.llm.support import read_rows
from tests.llm.test_packing import validate_sequence_lengths
from tests.support.duck import assert_matches_sql
from tests.support.forum import to_sorted_tuples


@pytest.fixture(scope="module")
def texts(sample_corpus):
    rows = read_rows(sample_corpus, "documents")
    return dict(sorted((row["doc_id"], row["text"]) for row in rows))


@pytest.fixture(scope="module")
def labels(sample_corpus):
    return {row["doc_id"]: row for row in read_rows(sample_corpus, "labels")}


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.url_verdicts, queries_sql.RULE_VERDICTS),
        (queries.archived_pages, queries_sql.ARCHIVE_RECORDS),
    ],
    ids=["url_verdicts", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_corpus, query, sql):
    assert assert_matches_sql(query(spark, sample_corpus), sql, sample_corpus) > 0


def test_quality_scores_are_accurate_without_label_leakage(
    spark, sample_corpus, labels, tmp_path
):
    rows = sorted(queries.quality_scores(spark, sample_corpus).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id]["quality"] for row in eval_rows])
        > 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(f"{sample_corpus}/documents.parquet")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels_df = queries.table(spark, sample_corpus, "labels")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == rows


def test_toxicity_predictions_are_accurate_on_held_out_documents(
    spark, sample_corpus, tmp_path
):
    # The smaller corpora have too few toxic documents to train on.
    corpus = Path(sample_corpus).with_name("sf0.1")
    (tmp_path / "documents.parquet").symlink_to(corpus / "documents.parquet")
    labels_df = queries.table(spark, corpus, "labels")
    labels_df.filter("doc_id % 3 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    predictions = dict(
        to_sorted_tuples(
            queries.toxicity_grades(spark, str(tmp_path)), "doc_id", "toxic"
        )
    )
    assert predictions.keys() == {
        row["doc_id"] for row in read_rows(corpus, "documents")
    }
    held_out = to_sorted_tuples(labels_df.filter("doc_id % 3 = 0"), "doc_id", "toxic")
    assert (
        np.mean([predictions[doc_id] for doc_id, is_toxic in held_out if is_toxic])
        > 0.85
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, is_toxic in held_out if not is_toxic])
        < 0.01
    )


def expected_article_text(page):
    blocks = re.split(
        r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
    )
    lines = (
        " ".join(html.unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
    )
    return "\n".join(filter(None, lines))


def test_main_text_matches_article_element(spark, sample_corpus):
    pages = (
        (row["page_id"], expected_article_text(row["html"]))
        for row in read_rows(sample_corpus, "pages")
    )
    actual = to_sorted_tuples(
        queries.main_texts(spark, sample_corpus), "page_id", "text", "n_chars"
    )
    assert actual == sorted((page_id, text, len(text)) for page_id, text in pages)


@pytest.fixture(scope="module")
def extractor(spark, sample_corpus):
    return fit_extractor(queries.table(spark, sample_corpus, "pages"))


@pytest.mark.parametrize(
    "changes",
    [
        {"<article>": '<article class="post comments-open">'},
        {"<article>": '<article class="story section-legal">'},
        {
            "<body>": "<body><form>",
            "<article>": '<div class="content">',
            "</article>": "</div>",
        },
        {
            "</article>": "<ul>"
            + '<li><a href="/more">Another story</a>' * 4
            + "</ul></article>"
        },
        {
            "</article>": '<div class="kommentare"><p>Sehr gut!<p>Finde ich nicht.</div></article>'
        },
        {"</h1>": '</h1><div class="artikeltext">'},
    ],
)
def test_extractor_handles_unseen_markup(extractor, sample_corpus, changes):
    pages = [row["html"] for row in read_rows(sample_corpus, "pages")]
    modified_pages = [
        re.sub("|".join(changes), lambda match: changes[match[0]], page)
        for page in pages
    ]
    texts = predict_main_texts(modified_pages, extractor)
    assert (
        np.mean(
            [text == expected_article_text(page) for text, page in zip(texts, pages)]
        )
        >= 0.95
    )


def test_repeat_removal_matches_brute_force(spark, sample_corpus, texts):
    expected = brute_force.remove_repeated_substrings(texts.values(), 100)
    assert to_sorted_tuples(queries.repeat_removal(spark, sample_corpus)) == [
        (
            doc_id,
            len(text.encode()),
            sum(length for _, length in spans),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for (doc_id, text), (deduplicated, spans) in zip(
            texts.items(), expected, strict=True
        )
    ]


def test_nearest_vectors_recall_is_at_least_90_percent(spark, sample_corpus):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(sample_corpus, "embeddings")
    }
    expected = brute_force.nearest(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = to_sorted_tuples(
        queries.nearest_vectors(spark, sample_corpus), "query_id", "rank", "vec_id"
    )
    assert [row[:2] for row in actual] == [
        (vec_id, rank) for vec_id in sorted(expected) for rank in range(1, 21)
    ]
    assert (
        np.mean(
            [neighbour_id in expected[query_id] for query_id, _, neighbour_id in actual]
        )
        >= 0.9
    )


def test_language_model_beats_unigram_baseline_on_held_out_texts(
    spark, sample_corpus, texts
):
    rows = sorted(queries.text_likelihoods(spark, sample_corpus).collect())
    held_out_mask = [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts]
    train_texts = [
        text
        for text, is_held_out in zip(texts.values(), held_out_mask)
        if not is_held_out
    ]
    expected = brute_force.compute_unigram_statistics(train_texts, texts.values())
    n_train_tokens = sum(row.n_tokens for row in rows if not row.held_out)
    assert [row[:6] for row in rows] == [
        (
            doc_id,
            is_held_out,
            n_tokens,
            n_known,
            n_train_tokens,
            pytest.approx(base_score, rel=1e-12),
        )
        for doc_id, is_held_out, (n_tokens, n_known, base_score) in zip(
            texts, held_out_mask, expected, strict=True
        )
    ]
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def hash_numbers(numbers):
    return sha256(",".join(map(str, np.ravel(numbers))).encode()).hexdigest()


def test_vector_clusters_match_brute_force_k_means(spark, sample_corpus):
    rows = read_rows(sample_corpus, "embeddings")
    rows.sort(key=lambda row: sha256(b"2:%d" % row["vec_id"]).hexdigest())
    points = [brute_force.quantize_vector(row["embedding"], 256) for row in rows]
    centroids, assignments = brute_force.k_means(points, points[:40], 5)
    inertia = [
        sum(
            distance
            for assigned_id, distance in assignments
            if assigned_id == cluster_id
        )
        for cluster_id in range(40)
    ]
    assert to_sorted_tuples(queries.vector_clusters(spark, sample_corpus)) == sorted(
        (
            row["vec_id"],
            cluster_id,
            distance,
            inertia[cluster_id],
            sum(inertia),
            hash_numbers(centroids[cluster_id]),
        )
        for row, (cluster_id, distance) in zip(rows, assignments, strict=True)
    )


def test_vector_codes_match_brute_force_product_quantisation(
    spark, sample_corpus, tmp_path
):
    embeddings_df = queries.table(spark, sample_corpus, "embeddings")
    embeddings_df = embeddings_df.selectExpr(
        "vec_id", "embedding", "if(label > 1, label, NULL) AS label"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = sorted(embeddings_df.collect())
    points = [brute_force.quantize_vector(row.embedding, 1024) for row in rows]
    codebooks, encoded = brute_force.product_quantize(points, 4, 256, 4)
    error_by_label = defaultdict(int)
    for row, (_, error) in zip(rows, encoded, strict=True):
        error_by_label[row.label] += error
    digest = hash_numbers(codebooks)
    assert to_sorted_tuples(queries.vector_codes(spark, str(tmp_path))) == [
        (row.vec_id, code.hex(), error, error_by_label[row.label], digest)
        for row, (code, error) in zip(rows, encoded, strict=True)
    ]


def test_only_documents_containing_benchmark_items_are_contaminated(
    spark, sample_corpus, texts
):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(row["text"]) for row in read_rows(sample_corpus, "benchmark")
    ]
    contains_item = [
        any(item in text for item in items)
        for text in map(normalize_text, texts.values())
    ]
    actual = to_sorted_tuples(
        queries.benchmark_leaks(spark, sample_corpus), "doc_id", "contaminated"
    )
    assert any(contains_item) and actual == list(zip(texts, contains_item, strict=True))


def test_simhash_groups_match_brute_force(spark, sample_corpus, texts):
    doc_ids = list(texts)
    fingerprints = [brute_force.simhash(text) for text in texts.values()]
    groups = brute_force.cluster_fingerprints(fingerprints, 2)
    assert to_sorted_tuples(queries.simhash_groups(spark, sample_corpus)) == [
        (doc_id, f"{fingerprint:016x}", doc_ids[group])
        for doc_id, fingerprint, group in zip(doc_ids, fingerprints, groups)
    ]


def test_packing_covers_all_tokens_with_high_fill_rate(
    spark, sample_corpus, texts, tokenizer_folder
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/{queries.TOKENIZER_FILE}")
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.values()
    )
    tokens_by_doc = {
        doc_id: [*encoding.ids, 2]
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }
    rows = sorted(queries.packed_pieces(spark, sample_corpus).collect())
    packed_counts = defaultdict(int)
    for row in rows:
        token_ids = np.array(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.start, row.ids_crc32) == (
            packed_counts[row.doc_id],
            zlib.crc32(token_ids),
        )
        packed_counts[row.doc_id] += row.length
    sequence_lengths = validate_sequence_lengths(rows)
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths) <= 1024 and np.mean(sequence_lengths) > 0.99 * 1024


def test_cli_writes_query_result(spark, sample_corpus, texts, tmp_path):
    main(
        ["benchmark_leaks", "--tables", sample_corpus, "--output", f"{tmp_path}/leaks"]
    )
    assert spark.read.parquet(f"{tmp_path}/leaks").count() == len(texts)
