import math
import os
import random
import struct
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filinglake.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    solve_bin_packing,
)
from filinglake.llm.jobs import sequence_packing
from filinglake.llm.packing import (
    DEFAULT_TOKENIZER_FILE,
    PackingConfig,
    assemble_sequences,
    pack_documents,
    repack_underfull,
)
from filinglake.llm.tokens import TextEncoder
from filinglake.scratch import materialize
from tests.llm.corpora import ODD_TEXTS, random_text, with_extra_columns


@cache
def load(name=DEFAULT_TOKENIZER_FILE):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), TextEncoder(tokenizer_json)


def encode_token_ids(text, name=DEFAULT_TOKENIZER_FILE):
    ids = load(name)[0].encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = encode_token_ids(text) + bytes(4)
        for chunk_idx, start in enumerate(range(0, len(ids) // 4, capacity)):
            chunk = ids[4 * start :][: 4 * capacity]
            yield doc_id, chunk_idx, start, len(chunk) // 4, chunk


def sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def min_bin_count(sizes, capacity, residuals=()):
    if not sizes:
        return len(residuals)
    size, *rest = sizes
    candidate_bins = enumerate([*residuals, capacity])
    next_states = {
        tuple(sorted([*residuals[:i], residual - size, *residuals[i + 1 :]]))
        for i, residual in candidate_bins
    }
    return min(
        min_bin_count(rest, capacity, state) for state in next_states if state[0] >= 0
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(1, 30), st.integers(6, 15)), max_size=9))
def test_solver_finds_minimum_bin_count(sizes):
    bins = solve_bin_packing(sizes, 30, max_steps=None)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert (
        bin_count_lower_bound(sizes, 30)
        <= len(bins)
        == min_bin_count(sorted(sizes, reverse=True), 30)
    )


def test_solver_beats_best_fit_and_falls_back_without_step_budget():
    rng = random.Random(7)
    sizes = [rng.randint(300, 900) for _ in range(2000)]
    assert len(solve_bin_packing(sizes, 2048, max_steps=0)) == len(
        best_fit_decreasing(sizes, 2048)
    )
    assert len(solve_bin_packing(sizes, 2048, max_steps=30_000)) <= 0.98 * len(
        best_fit_decreasing(sizes, 2048)
    )


def test_solver_packs_many_small_items_optimally():
    assert len(
        solve_bin_packing([1] * 10_000 + [700] * 7, 2048, max_steps=1000)
    ) == math.ceil(14_900 / 2048)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            ["It's", " ", "\n", "Ça,", "ÿßµª", ".", "é", "<|endoftext|>"]
        )
    )
)
def test_encoder_fast_paths_match_reference_tokenizer(name, parts):
    texts = ["".join(parts), "", " ".join(parts)]
    assert load(name)[1].encode([text.encode() for text in texts]) == [
        encode_token_ids(text, name) for text in texts
    ]


def test_edge_case_rows_are_packed_losslessly_regardless_of_partitioning(frame):
    rng = random.Random(8)
    rows = [
        *enumerate(
            ODD_TEXTS + [random_text(rng, rng.randrange(20)) for _ in range(60)]
        ),
        (None, "no id"),
    ]
    rows += [(3, "a row that is repeated")] * 70
    documents = with_extra_columns(frame(rows), "ids", "length")
    config = PackingConfig(capacity=64, pool_documents=30)
    packed_df = pack_documents(documents, packing=config)
    chunks = packed_df.collect()
    assert sorted((chunk[:5] for chunk in chunks), key=str) == sorted(
        expected_chunks(rows, 64), key=str
    )
    assert max(sequence_lengths(chunks)) == 64
    assert set(
        pack_documents(documents.repartition(7), packing=config).coalesce(1).collect()
    ) == set(chunks)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )
    assert pack_documents(frame([])).isEmpty()


def test_repacking_reclaims_unused_pool_capacity_and_preserves_full_sequences(frame):
    rng = random.Random(9)
    config = PackingConfig(capacity=64, pool_documents=40)
    rows = [
        *enumerate(" ".join(["a"] * rng.randrange(40)) for _ in range(1200)),
        (None, None),
        (3, ""),
        (3, ""),
    ]
    packed_df = materialize(
        with_extra_columns(pack_documents(frame(rows), packing=config), "pool")
    )
    before = packed_df.collect()
    after = repack_underfull(packed_df, config).collect()
    assert sorted((chunk[:5] for chunk in after), key=str) == sorted(
        expected_chunks(rows, 64), key=str
    )
    assert {chunk for chunk in before if not chunk.room} <= set(after)
    assert sorted(64 - chunk.room for chunk in after if not chunk.offset) == sorted(
        sequence_lengths(after)
    )
    lower_bound = bin_count_lower_bound([chunk.length for chunk in before], 64)
    assert (
        len(sequence_lengths(before)) >= lower_bound + 10
        and len(sequence_lengths(after)) <= lower_bound + 3
    )
    assert max(sequence_lengths(after)) == 64
    assert set(repack_underfull(packed_df.repartition(5), config).collect()) == set(
        after
    )
    assert repack_underfull(packed_df.limit(0), config).isEmpty()


def test_repacking_keeps_existing_layout_when_solver_result_is_worse(frame):
    texts = [" ".join(["a"] * (size - 1)) for size in (8, 6, 6) * 30]
    optimal_df = materialize(
        pack_documents(frame(texts), packing=PackingConfig(capacity=21))
    )
    assert (
        len(sequence_lengths(optimal_df.collect()))
        == 30
        < len(best_fit_decreasing((8, 6, 6) * 30, 21))
    )
    assert set(
        repack_underfull(optimal_df, PackingConfig(capacity=21, max_steps=0)).collect()
    ) == set(optimal_df.collect())


def test_job_packs_at_least_as_tightly_as_best_fit(spark, sample_dir, sample_documents):
    chunks = sequence_packing(spark, sample_dir).collect()
    expected = expected_chunks(
        [(row["doc_id"], row["text"]) for row in sample_documents], 2048
    )
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 2048 and len(lengths) <= len(
        best_fit_decreasing([chunk.length for chunk in chunks], 2048)
    )
    lower_bound = bin_count_lower_bound([chunk.length for chunk in chunks], 2048)
    assert {(chunk.lower_bound, chunk.gap) for chunk in chunks} == {
        (lower_bound, len(lengths) - lower_bound)
    }


def test_job_reports_optimality_gap_closed_by_exhaustive_search(spark, frame, tmp_path):
    texts = [" ".join(["a"] * (size - 1)) for size in (8, 8, 6, 6, 6, 6)]
    frame(texts).write.parquet(f"{tmp_path}/documents.parquet")
    for exhaustive, gap in [(False, 1), (True, 0)]:
        chunks = sequence_packing(
            spark, str(tmp_path), capacity=20, max_steps=0, exhaustive=exhaustive
        ).collect()
        assert {(chunk.lower_bound, chunk.gap) for chunk in chunks} == {(2, gap)}
