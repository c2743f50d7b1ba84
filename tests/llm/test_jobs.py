import pytest

from filinglake import cli
from filinglake.llm import jobs
from filinglake.plans import discover_jobs

JOBS = discover_jobs(jobs)


@pytest.fixture(scope="module")
def wordless(spark, tmp_path_factory):
    """Write a corpus of null or blank texts, with extra columns whose names collide with output columns."""
    path = tmp_path_factory.mktemp("wordless")
    rows = [
        (doc_id, text, None, 1, 1, 1)
        for doc_id, text in [(1, None), (2, ""), (3, " \n"), (None, None)]
    ]
    schema = "doc_id int, text string, lang string, size int, spans int, n_words int"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(None, None), (1, "a")], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    embeddings_df = spark.createDataFrame(
        [(row[0], [0.0] * 64) for row in rows], "vec_id int, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{path}/embeddings.parquet")
    captures = [(row[0], row[1], None) for row in rows]
    tables = {
        "captures": spark.createDataFrame(
            captures, "page_id int, url string, fetched_at timestamp"
        ),
        "list_history": spark.createDataFrame(
            [], "list_name string, pattern string, day date, action string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("job", JOBS)
def test_each_command_preserves_rows_with_null_or_blank_text(
    spark, wordless, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main([job, wordless, "--result", f"{tmp_path}/result"], JOBS)
    ids = [row[0] for row in spark.read.parquet(f"{tmp_path}/result").collect()]
    assert sorted(ids, key=str) == [1, 2, 3, None]
