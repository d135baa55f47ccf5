"""Compare the corpus queries with reference implementations on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farpoint.llm import queries
from farpoint.llm.vectors.codes import normalize_vectors
from tests.llm import test_near_duplicates, test_personal_data, test_secret_scan
from tests.llm.corpus import (
    make_documents_df,
    collect_by_key,
    generate_text,
    split_on_whitespace,
)
from tests.llm.test_mixing import expected_targets
from tests.llm.test_packing import token_ids
from tests.llm.test_vectors import make_vectors_at_cosine


def read_column_by_key(tables, table_name, key_col, value_col):
    table = pq.read_table(f"{tables}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


@pytest.fixture(scope="module")
def texts(tables):
    return read_column_by_key(tables, "documents", "doc_id", "text")


def summarize_spans(spans, kinds):
    serialized = ",".join(
        ":".join(map(str, span)) for span in spans if span[0] in kinds
    )
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def test_near_duplicate_groups(spark, tables, texts):
    result_df = queries.near_duplicate_groups(spark, tables)
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert collect_by_key(result_df) == test_near_duplicates.brute_force_clusters(
        texts, 85
    )


def test_benchmark_contamination(spark, tables, texts):
    def ngrams(text, n):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[i:] for i in range(n))))

    def find_overlapping_docs(n):
        items = read_column_by_key(tables, "benchmark", "item_id", "text").values()
        benchmark_ngrams = set().union(*(ngrams(item, n) for item in items))
        return {
            doc_id
            for doc_id, text in texts.items()
            if ngrams(text, n) & benchmark_ngrams
        }

    is_contaminated = collect_by_key(
        queries.benchmark_contamination(spark, tables), "contaminated"
    )
    assert (
        set()
        < find_overlapping_docs(13)
        <= {doc_id for doc_id in texts if is_contaminated[doc_id]}
        <= find_overlapping_docs(7)
    )


def test_secret_findings(spark, tables, texts):
    findings_df = queries.secret_findings(spark, tables)
    kinds = ("assign", "access", "hex")
    assert collect_by_key(
        findings_df, "n_assign", "n_access", "n_hex", "base_sha256"
    ) == {
        doc_id: summarize_spans(test_secret_scan.brute_force(text), kinds)
        for doc_id, text in texts.items()
    }


def test_personal_data_findings(spark, tables, texts):
    findings_df = queries.personal_data_findings(spark, tables)
    kinds = test_personal_data.PATTERNS
    assert collect_by_key(
        findings_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
    ) == {
        doc_id: summarize_spans(test_personal_data.brute_force_spans(text), kinds)
        for doc_id, text in texts.items()
    }


def test_packed_pieces(spark, tables, texts):
    chunks = queries.packed_pieces(spark, tables).collect()
    ids_by_doc = token_ids(texts)
    for chunk in chunks:
        expected_ids = np.array(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert chunk.ids_crc32 == zlib.crc32(expected_ids)
    total_tokens = sum(chunk.length for chunk in chunks)
    assert (
        sum(map(len, ids_by_doc.values()))
        == total_tokens
        > 0.99 * 1_024 * len({chunk.sequence_id for chunk in chunks})
    )


def test_language_model_scores(spark, tables, texts):
    rows = queries.language_model_scores(spark, tables).collect()
    assert {row.doc_id: (row.held_out, row.n_tokens) for row in rows} == {
        doc_id: (
            zlib.crc32(str(doc_id).encode()) % 10 == 0,
            len(split_on_whitespace(text)) + 1,
        )
        for doc_id, text in texts.items()
    }
    assert {row.train_tokens for row in rows} == {
        sum(r.n_known for r in rows if not r.held_out)
    }
    assert all(-7 * row.n_subwords < row.score < 0 for row in rows)


def test_language_model_scores_rows_with_duplicate_ids_independently(spark, tmp_path):
    short_text = generate_text(10, 0)
    long_text = generate_text(200, 1)
    rows = [
        (1, short_text),
        (2, long_text),
        *((doc_id, text) for doc_id in (3, None) for text in (short_text, long_text)),
    ]
    make_documents_df(spark, [*rows, (2, long_text)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scored_rows = queries.language_model_scores(spark, str(tmp_path)).collect()
    score_by_length = {
        row.n_tokens: row.score for row in scored_rows if row.doc_id in (1, 2)
    }
    assert len(scored_rows) == 7
    assert [row.score for row in scored_rows] == pytest.approx(
        [score_by_length[r.n_tokens] for r in scored_rows]
    )


def test_language_model_scores_are_independent_of_partitioning_and_batch_size(
    spark, tmp_path
):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(400, doc_id)) for doc_id in range(400)]
    )
    scores_by_run = []
    for num_partitions, batch_size in ((1, 7), (16, 10_000)):
        docs_df.repartition(num_partitions).write.parquet(
            f"{tmp_path}/{num_partitions}/documents.parquet"
        )
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        scores_by_run.append(
            collect_by_key(
                queries.language_model_scores(spark, f"{tmp_path}/{num_partitions}"),
                "score",
            )
        )
    assert scores_by_run[0] == pytest.approx(scores_by_run[1], 1e-6)


def test_page_articles(spark, tables):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    assert collect_by_key(queries.page_articles(spark, tables), "text") == {
        page_id: extract_article_text(markup)
        for page_id, markup in read_column_by_key(
            tables, "pages", "page_id", "html"
        ).items()
    }


def test_embedding_groups(spark, tables):
    vectors = read_column_by_key(tables, "embeddings", "vec_id", "embedding")
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    neighbor_counts = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    assert collect_by_key(queries.embedding_groups(spark, tables), "n_links") == dict(
        zip(vectors, neighbor_counts)
    )


def test_embedding_groups_finds_injected_near_duplicates_across_buckets(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(5_000, 64)))
    unit_vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:400], rng.uniform(0.93, 1, 400), rng),
        ]
    )
    table = pa.table(
        {"vec_id": np.arange(len(unit_vectors)), "embedding": list(unit_vectors)}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    neighbor_counts = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    actual = collect_by_key(queries.embedding_groups(spark, str(tmp_path)), "n_links")
    assert actual == dict(enumerate(neighbor_counts)) and neighbor_counts.sum() > 500


def test_source_mix(spark, tables, texts):
    sources = read_column_by_key(tables, "documents", "doc_id", "source")
    sizes = Counter()
    for doc_id, text in texts.items():
        sizes[sources[doc_id]] += len(split_on_whitespace(text))
    targets = expected_targets(sizes, dict(zip(sorted(sizes), cycle((5, 2, 1)))))
    mix_df = queries.source_mix(spark, tables)
    assert collect_by_key(mix_df, "target") == pytest.approx(
        {doc_id: float(targets[sources[doc_id]]) for doc_id in texts}
    )
    words_by_source = collect_by_key(mix_df.groupBy("source").sum("taken"))
    assert words_by_source == {
        source: int(target + 0.5) for source, target in targets.items()
    }


def test_queries_leave_session_config_unchanged(spark, tables):
    original_conf = spark.conf.getAll
    queries.benchmark_contamination(spark, tables)
    assert spark.conf.getAll == original_conf


def test_license_findings(spark, tables, texts):
    licenses_by_doc = collect_by_key(
        queries.license_findings(spark, tables), "licenses"
    )
    notices = {
        "MIT": "Released under the MIT License",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    }
    for doc_id, text in texts.items():
        assert {name for name, notice in notices.items() if notice in text} <= set(
            licenses_by_doc[doc_id]
        )
        assert re.search("(?i)license|rights", text) or not licenses_by_doc[doc_id]


def test_document_languages(spark, tables):
    labels = read_column_by_key(tables, "documents", "doc_id", "lang")
    predictions = collect_by_key(
        queries.document_languages(spark, tables).filter("held_out"), "lang_pred"
    )
    assert predictions.keys() == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert sum(
        labels[doc_id] == language for doc_id, language in predictions.items()
    ) >= 0.95 * len(predictions)
