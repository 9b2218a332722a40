"""Tests for the corpus pipeline, using synthetic documents that exercise each stage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from centrate.llm.jobs import TOKENIZER_FILE
from centrate.llm.tokenization import TOKEN_DTYPE, Vocabulary
from centrate.operators.small_data import create_local_dataframe
from centrate.storage import files
from centrate.storage.table import load_table
from centrate.storage.workspace import get_shared_root
from tests.llm.corpora import (
    collect_by_doc_id,
    create_corpus,
    edited,
    prose,
    read_table_records,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples

ITEM, PAGE = prose(1, 30), prose(2, 200)
FOOTER = "\n".join(prose(k, 8) for k in (3, 4, 5))
TEXTS = {
    1: f"{prose(6, 50)}\n{FOOTER}",
    2: f"{prose(7, 50)}\n{FOOTER}",
    3: FOOTER,
    4: PAGE,
    5: edited(PAGE, 0, 2),
    6: PAGE,
    7: f"{prose(8, 100)} {ITEM}",
    8: f"{prose(9, 20_000)} {ITEM}",
    9: None,
    10: "",
    11: "404 ... 500",
}


def documents(spark, texts: dict):
    docs = create_corpus(
        spark,
        [
            (doc_id, text, None if doc_id == 4 else "made-up")
            for doc_id, text in texts.items()
        ],
    )
    return with_conflicting_columns(
        docs.withColumn("n_chars", F.char_length("text").cast("long")),
        "kept",
        "score",
        "row",
    )


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    create_local_dataframe(
        spark, [(1, ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, data_dir):
    docs, dropped_ids = documents(spark, TEXTS), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        output_df = spark.read.parquet(f"{data_dir}/{name}")
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            collect_by_doc_id(docs).keys() - collect_by_doc_id(output_df).keys()
        )
        docs = output_df
    assert dropped_ids == [{9, 10, 11}, {3}, {5, 6}, {7}]
    expected = {1: TEXTS[1], 2: prose(7, 50), 4: PAGE, 8: TEXTS[8]}
    assert collect_by_doc_id(docs) == collect_by_doc_id(documents(spark, expected))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_later_stages_keep_null_or_empty_texts_and_duplicate_rows(
    spark, data_dir, stage
):
    docs = create_corpus(spark, [(1, None), (2, ""), (3, FOOTER), (3, FOOTER)])
    assert sorted(collect_tuples(stage(spark, docs, data_dir).select("doc_id"))) == [
        (1,),
        (2,),
        (3,),
        (3,),
    ]


def test_language_filter_without_labels_drops_only_texts_with_no_letters(
    spark, data_dir
):
    docs = create_corpus(spark, [(1, None), (2, "12"), (3, "text")])
    assert set(
        collect_by_doc_id(corpus_pipeline.keep_known_languages(spark, docs, data_dir))
    ) == {3}


def test_drops_unknown_language_in_same_script_and_keeps_short_clean_texts(
    spark, medium_dir
):
    docs = read_table_records(medium_dir)
    known_rows = [
        (doc["doc_id"], doc["text"], doc["lang"]) for doc in docs if doc["lang"] != "es"
    ]
    unknown_rows = [(doc["doc_id"], doc["text"]) for doc in docs if doc["lang"] == "es"]
    # Synthetic texts: random letters (with and without a label) and a few common words.
    gibberish_rows = [(-1, prose(1, 1000)), (-2, prose(2, 5000), "en")]
    clean_rows = [(-3, "It was in the"), (-4, "the and of " * 1000)]
    input_df = create_corpus(
        spark, [*known_rows, *unknown_rows, *gibberish_rows, *clean_rows]
    )
    retained_ids = set(
        collect_by_doc_id(
            corpus_pipeline.keep_known_languages(spark, input_df, medium_dir)
        )
    )
    assert np.mean([doc_id in retained_ids for doc_id, _ in unknown_rows]) < 0.1
    assert retained_ids - {doc_id for doc_id, _ in unknown_rows} == {
        row[0] for row in [*known_rows, *clean_rows]
    }


def test_language_filter_generalizes_from_one_short_example(spark, data_dir):
    docs = create_corpus(
        spark, [(1, prose(1, 8, "abcdef"), "made-up"), (2, prose(2, 20, "abcdef"))]
    )
    assert set(
        collect_by_doc_id(corpus_pipeline.keep_known_languages(spark, docs, data_dir))
    ) == {1, 2}


@pytest.mark.parametrize(
    ("texts", "packed"), [(TEXTS, {1, 2, 4, 8}), ({}, set())], ids=["planted", "empty"]
)
def test_run_packs_retained_documents_and_cleans_up_scratch(
    spark, data_dir, texts, packed
):
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    scratch_dir = f"{get_shared_root(spark)}/centrate-scratch"
    initial_entries = set(files.children(spark, scratch_dir))
    assert set(collect_by_doc_id(corpus_pipeline.run(spark, data_dir))) == packed
    assert set(files.children(spark, scratch_dir)) == initial_entries


@pytest.fixture
def use_marking_stages(spark, data_dir, monkeypatch):
    """Return a function that stubs the filter stages. Each stub calls ``on_start`` and appends its name to every text."""
    create_corpus(spark, [(1, "first"), (1, "first"), (2, "second")]).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    def patch_stages(on_start) -> None:
        def make_stub_stage(name: str):
            def stage(spark, docs, data_dir):
                on_start(name)
                return docs.withColumn("text", F.concat("text", F.lit(f" {name}")))

            return name, stage

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [*map(make_stub_stage, "abcd"), corpus_pipeline.STAGES[-1]],
        )

    return patch_stages


def test_cli_writes_token_ids_and_deletes_intermediate_tables_early(
    spark, data_dir, use_marking_stages, monkeypatch
):
    scratch_dir = f"{get_shared_root(spark)}/centrate-scratch"
    table_counts = []
    use_marking_stages(
        lambda _: table_counts.append(len(files.children(spark, scratch_dir)))
    )
    monkeypatch.setattr(corpus_pipeline, "get_session", lambda: spark)
    corpus_pipeline.main(["--data", data_dir, "--output", f"{data_dir}/out"])
    assert max(table_counts) == len(files.children(spark, scratch_dir)) + 2
    ((ids,),) = collect_tuples(
        load_table(spark, f"{data_dir}/out/sequences").select("ids")
    )
    ids, tokenizer = np.frombuffer(ids, TOKEN_DTYPE), Tokenizer.from_str(
        Vocabulary.load(TOKENIZER_FILE).definition
    )
    texts = [
        tokenizer.decode(chunk[:-1].tolist())
        for chunk in np.split(ids, np.flatnonzero(ids == 0)[:-1] + 1)
    ]
    assert sorted(texts) == ["first a b c d", "first a b c d", "second a b c d"]


def test_run_resumes_from_failed_stage(spark, data_dir, use_marking_stages):
    def fail_once(name: str) -> None:
        started_stages.append(name)
        if started_stages == ["a", "b", "c"]:
            raise OSError("made-up failure")

    started_stages, output_dir = [], f"{data_dir}/out"
    use_marking_stages(fail_once)
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, data_dir, output_dir, resumable=True)
    assert corpus_pipeline.run(spark, data_dir, output_dir, resumable=True).count() == 3
    assert started_stages == ["a", "b", "c", "c", "d"]
    assert (
        collect_by_doc_id(load_table(spark, f"{output_dir}/d"))[2]["text"]
        == "second a b c d"
    )
