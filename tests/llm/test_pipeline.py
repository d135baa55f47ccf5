from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from farpoint.sources.scratch import scratch_scope
from tests.frames import make_df, collect_sorted_tuples
from tests.llm.corpus import add_conflicting_columns, generate_text
from tests.llm.test_packing import reassemble_pieces, token_ids

BENCHMARK_QUOTE = generate_text(20, 99)
CLEAN_TEXTS = {doc_id: generate_text(60, doc_id) for doc_id in range(10, 30)}
# Dummy password, not a real credential.
TEXT_WITH_SECRET = f"{generate_text(40, 1)} password: hunter2hunter2 end"
TEXTS = [
    *CLEAN_TEXTS.items(),
    (1, None),
    (2, "12345 ???"),
    (3, TEXT_WITH_SECRET),
    (4, f"{generate_text(40, 2)} {BENCHMARK_QUOTE}"),
    (10, CLEAN_TEXTS[10]),
    (31, CLEAN_TEXTS[11].upper()),
    (32, f"{CLEAN_TEXTS[12]} more"),
]
EXPECTED_TEXTS = CLEAN_TEXTS | {3: f"{generate_text(40, 1)} [SECRET] end"}


def make_documents_df(spark, texts):
    rows = [
        (doc_id, text, "en" if doc_id != 13 else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return add_conflicting_columns(make_df(spark, rows, schema))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    make_documents_df(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    make_df(spark, [(1, BENCHMARK_QUOTE)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_packs_only_clean_text_and_deletes_intermediate_outputs(spark, folder):
    with scratch_scope(spark):
        chunks_df = corpus_pipeline.run(spark, folder)
        assert reassemble_pieces(chunks_df.collect(), "doc_id", "start") == token_ids(
            EXPECTED_TEXTS
        )
        output_dir = Path(urlparse(chunks_df.inputFiles()[0]).path).parent
        assert list(output_dir.parent.iterdir()) == [output_dir]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [3, 3, 4, None]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("secret_scan", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_preserves_schema(
    spark, folder, name, ids
):
    texts = {
        1: None,
        2: "",
        3: CLEAN_TEXTS[10],
        4: generate_text(50_000, 0),
        None: CLEAN_TEXTS[11],
    }
    docs_df = make_documents_df(spark, [*texts.items(), (3, texts[3])])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        make_documents_df(spark, [(doc_id, texts[doc_id]) for doc_id in ids])
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, make_documents_df(spark, []), folder).count() == 0


def test_packing_stage_handles_edge_case_rows(spark, folder):
    texts = {
        1: None,
        2: "",
        3: CLEAN_TEXTS[10],
        4: generate_text(50_000, 0),
        None: CLEAN_TEXTS[11],
    }
    docs_df = make_documents_df(spark, [*texts.items(), (3, texts[3])])
    chunks_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert dict(chunks_df.groupBy("doc_id").sum("length").collect()) == {
        doc_id: len(ids) * (2 if doc_id == 3 else 1)
        for doc_id, ids in token_ids(texts).items()
    }


def test_language_filter_keeps_prose_when_corpus_is_unlabeled(spark, folder, caplog):
    docs_df = make_documents_df(spark, TEXTS).selectExpr(
        "* EXCEPT (lang)", "STRING(NULL) AS lang"
    )
    assert (
        corpus_pipeline.filter_languages(spark, docs_df, folder).count()
        == len(TEXTS) - 2
    )
    assert "no language was learned" in caplog.text
