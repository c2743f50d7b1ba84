import hashlib
import random
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filinglake.llm.decontamination import (
    BenchmarkBlock,
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
    search_shard,
)
from filinglake.llm.jobs import benchmark_contamination
from tests.llm.corpora import (
    ODD_TEXTS,
    ascii_lower,
    extra_columns_preserved,
    random_text,
    with_extra_columns,
)


def tokenize(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text))


def build_ngram_index(items, width):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                item_id or ""
            )
    return ngram_index


def reference_contamination(text, ngram_index):
    words = tokenize(text)
    hits = set()
    item_ids = set()
    for width in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - width + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + width])):
                hits = hits | set(range(start, start + width))
                item_ids = item_ids | matched_ids
    return len(words), sorted(hits), sorted(item_ids)


def longest_match(text, items, width):
    words, matches = tokenize(text), []
    for item_id, item in items:
        item = tokenize(item)
        for length in range(max(1, min(width, len(item))), len(item) + 1):
            for start in range(len(words) - length + 1):
                passage, positions = words[start : start + length], range(
                    len(item) - length + 1
                )
                matches += [
                    (-length, start, item_id, pos)
                    for pos in positions
                    if item[pos : pos + length] == passage
                ]
    return (-min(matches)[0], *min(matches)[1:]) if matches else None


@pytest.fixture
def benchmark_of(spark):
    return lambda items: spark.createDataFrame(items, "item_id string, text string")


texts = st.lists(
    st.lists(st.sampled_from(["a ", "A, ", "b-", "é "]), max_size=12).map("".join),
    max_size=4,
)


@settings(deadline=None, max_examples=500)
@given(texts.filter(len), texts)
def test_search_shard_matches_brute_force(documents, item_texts):
    items = [(str(8 + i % 3), text) for i, text in enumerate(item_texts)]
    block = BenchmarkBlock.of([(item_id, text.encode()) for item_id, text in items])
    result = search_shard([text.encode() for text in documents], block, 3)
    for row, text in enumerate(documents):
        actual = (
            result["n_words"][row],
            result["hit_words"][row].as_py(),
            result["item_ids"][row],
        )
        assert actual == reference_contamination(text, build_ngram_index(items, 3))
        assert (result["longest"][row] or ())[:3] == (
            longest_match(text, items, 3) or ()
        )[:3]


@pytest.mark.parametrize(
    "search",
    [DecontaminationConfig(), DecontaminationConfig(shard_bytes=300, block_bytes=200)],
)
def test_handles_edge_case_rows_across_shard_and_block_sizes(
    frame, benchmark_of, search
):
    rng = random.Random(2)
    long_item = random_text(rng, 30)
    other_item = random_text(rng, 25)
    items = [
        ("10", long_item),
        ("10", long_item),
        ("9", other_item),
        (None, "Word"),
        ("e", ""),
        ("n", None),
        ("p", "?!"),
    ]
    injected_rows = [
        f"before {long_item.upper()} after {other_item}",
        " ".join(long_item.split()[:9]),
        " ".join(long_item.split()[9:19]),
        (None, other_item.replace(" ", ",\n")),
        (3, "word"),
        *[(4, f"{other_item} {long_item}")] * 2,
    ]
    extra_columns = ("item_id", "n_words", "digest", "more", "found")
    documents = with_extra_columns(frame(ODD_TEXTS + injected_rows), *extra_columns)
    rows = find_contamination(documents, benchmark_of(items), search).collect()
    assert len(rows) == len(ODD_TEXTS + injected_rows) and extra_columns_preserved(
        rows, *extra_columns
    )
    for row in rows:
        assert row.contamination[:3] == reference_contamination(
            row.text, build_ngram_index(items, 10)
        )
        assert row.contamination.longest == longest_match(
            row.text, [(i or "", text) for i, text in items], 10
        )


def test_multi_block_benchmark_does_not_materialize_corpus(frame, benchmark_of):
    rng = random.Random(5)
    items = [(str(i), random_text(rng, 12)) for i in range(12)]
    documents = frame(
        [
            " ".join(text for _, text in items),
            *(random_text(rng, 50) for _ in range(20)),
        ]
    )
    result_df = find_contamination(
        documents, benchmark_of(items), DecontaminationConfig(block_bytes=300)
    )
    assert result_df.columns == ["doc_id", "text", "contamination"]
    item_ids_by_doc = {
        row.doc_id: row.contamination.item_ids for row in result_df.collect()
    }
    assert item_ids_by_doc == {0: sorted(dict(items))} | dict.fromkeys(range(1, 21), [])
    scratch_tables = [pq.read_table(path) for path in result_df.inputFiles()]
    assert 0 < sum(map(len, scratch_tables)) < 4 and not any(
        "text" in table.column_names for table in scratch_tables
    )


def test_drops_only_contaminated_rows(frame, benchmark_of):
    item = random_text(random.Random(3), 12)
    long_text = random_text(random.Random(4), 150_000)
    documents = with_extra_columns(
        frame([None, "clean", f"{long_text} {item}", long_text]), "contamination"
    )
    rows = drop_contaminated(documents, benchmark_of([("1", item)])).collect()
    assert sorted(row.doc_id for row in rows) == [0, 1, 3] and extra_columns_preserved(
        rows, "contamination"
    )
    assert drop_contaminated(documents, benchmark_of([])).count() == 4
    assert drop_contaminated(frame([]), benchmark_of([("1", item)])).isEmpty()


@pytest.mark.parametrize("vocabulary", [1, 5000])
def test_very_long_match_avoids_quadratic_runtime(vocabulary):
    item = random_text(random.Random(6), 80_000, vocabulary)
    start_time = time.process_time()
    result = search_shard(
        [f"before {item} after".encode()],
        BenchmarkBlock.of([("1", f"title {item}".encode())]),
        10,
    )
    assert (
        result["longest"] == [(80_000, 1, "1", 1)]
        and time.process_time() - start_time < 15
    )


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ngram_index = build_ngram_index(
        [(str(item["item_id"]), item["text"]) for item in items], 10
    )
    rows = {
        row.doc_id: row[1:6]
        for row in benchmark_contamination(spark, sample_dir).collect()
    }
    for document in sample_documents:
        n_words, hits, item_ids = reference_contamination(document["text"], ngram_index)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert rows[document["doc_id"]] == (
            n_words,
            len(hits),
            len(item_ids),
            digest,
            bool(hits),
        )
    assert any(row[-1] for row in rows.values())
