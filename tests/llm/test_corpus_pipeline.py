import random

import pytest

import corpus_pipeline
from filinglake.scratch import materialize
from tests.llm.corpora import (
    ODD_TEXTS,
    replace_random_words,
    extra_columns_preserved,
    with_extra_columns,
)
from tests.llm.test_language import make_synthetic_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(20)
    path = tmp_path_factory.mktemp("corpus")
    clean_texts = [make_synthetic_text(rng, "ka", 150) for _ in range(30)]
    benchmark_text = make_synthetic_text(rng, "ka", 20)
    # The email address and password are fake test data.
    edge_cases = [
        f"{make_synthetic_text(rng, 'ka', 150)} ann@mail.example.com password=hunter22",
        make_synthetic_text(rng, "ka", 3000),
    ]
    edge_cases += [None, "123", make_synthetic_text(rng, "unknown", 150)]
    edge_cases += [
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 1),
        f"{clean_texts[2][:300]} {benchmark_text}",
    ]
    rows = [
        (n, text, "ka" if n < 30 else None, None, text and len(text))
        for n, text in enumerate(clean_texts + edge_cases)
    ]
    spark.createDataFrame([*rows, rows[3]], SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_filters_expected_documents(spark, folder):
    extra_cols = ("language", "contamination", "replaced", "component_id", "ids")
    docs = with_extra_columns(
        spark.read.parquet(f"{folder}/documents.parquet"), *extra_cols
    )
    expected_ids_by_stage = [
        [*range(32), 3, 35, 36, 37],
        [*range(32), 37],
        range(32),
        range(32),
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, folder))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes and extra_columns_preserved(
            rows, *extra_cols
        )
        assert sorted(row.doc_id for row in rows) == sorted(expected_ids)
    assert all(
        row.n_chars == len(row.text) and "ann@mail" not in row.text for row in rows
    )
    assert [row.doc_id for row in rows if row.text.endswith("password=<secret>")] == [
        30
    ]

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert sorted(chunk.doc_id for chunk in chunks if chunk.piece == 0) == list(
        range(32)
    )
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(chunks)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_empty_output(spark, folder, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_null_empty_duplicate_and_very_long_texts(
    spark, folder, name, stage
):
    rng = random.Random(21)
    texts = [
        *ODD_TEXTS[:3],
        make_synthetic_text(rng, "ka", 120_000),
        *(make_synthetic_text(rng, "ka", 150) for _ in range(5)),
    ]
    rows = [(doc_id, text, "ka", None, None) for doc_id, text in enumerate(texts)]
    rows.append(rows[-1])
    result = stage(spark, spark.createDataFrame(rows, SCHEMA), folder).collect()
    if name == "packing":
        assert sorted(chunk.doc_id for chunk in result if chunk.piece == 0) == [
            row[0] for row in rows
        ]
        assert sum(chunk.length for chunk in result if chunk.doc_id == 3) > 120_000
    else:
        assert sorted(result) == {
            "language_id": rows[3:],
            "near_duplicates": rows[:-1],
        }.get(name, rows)
