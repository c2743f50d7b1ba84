"""Represent documents as sets of hashed word shingles and count the tokens exclusive to each set."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.llm.batches import (
    ColumnBatch,
    map_batches,
    map_groups,
    iter_text_chunks,
    make_text_udf,
)
from filinglake.llm.ragged import singleton_mask, run_start_mask
from filinglake.llm.words import tokenize_texts

SKETCH_BANDS = 8
HASH_MULTIPLIERS = np.array(
    [xxhash.xxh3_64_intdigest(bytes([n])) | 1 for n in range(2 * SKETCH_BANDS)],
    np.uint64,
)

TOKENS_PER_BUCKET = 4_000_000
MIN_BUCKETS = 32
NOBODY = 0


def compute_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's tokens: the sorted, distinct 64-bit hashes of its ``width``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words yields
    a single shingle; a text with no words yields none.
    """
    words = tokenize_texts(texts, lower=True)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct()), np.uint64
    )[words.ids]
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], width - 1), 0)
    shingle_hashes = padded.copy()
    for shift in range(1, width):
        shingle_hashes ^= shingle_hashes >> np.uint64(29)
        shingle_hashes *= HASH_MULTIPLIERS[0]
        shingle_hashes[:-shift] += padded[shift:]

    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    sorted_hashes = (
        np.sort(shingle_hashes[start : start + count].view(np.int64))
        for start, count in zip(starts, counts)
    )
    return [tokens[run_start_mask(tokens)] for tokens in sorted_hashes]


def sketch(tokens: np.ndarray) -> np.ndarray:
    """Compute the LSH bands of a token set, each combining two MinHash values."""
    min_hashes = np.outer(HASH_MULTIPLIERS, tokens.view(np.uint64)).min(
        axis=1, initial=np.iinfo(np.uint64).max
    )
    return (min_hashes[0::2] * HASH_MULTIPLIERS[0] + min_hashes[1::2]).view(np.int64)


def profile(documents: DataFrame, width: int) -> Column:
    """Return a struct column that summarizes each text's shingle set.

    Its fields are ``n_shingles``, a 128-bit ``fingerprint``, the 64-bit ``code`` that :func:`count_exclusive_tokens`
    uses as its key, and a ``sketch`` of MinHash bands. Similar sets are likely to share at least one band.
    """
    schema = "n_shingles long, fingerprint binary, code long, sketch array<long>"
    return make_text_udf(
        documents.sparkSession, partial(_compute_signatures, width=width), schema
    )(documents["text"])


def count_exclusive_tokens(
    documents: DataFrame, width: int, total_tokens: int
) -> DataFrame:
    """Return a lower bound (``private``) on the number of tokens exclusive to each distinct set, keyed by ``code``.

    Tokens are shuffled in packed blocks, truncated to a bucket number plus 32 bits. A hash collision makes an exclusive
    token look shared, which only loosens the bound. A token shared by several sets in one chunk is emitted just twice,
    with no owner, so very common phrases or texts do not skew a bucket.
    """
    buckets = max(MIN_BUCKETS, math.ceil(total_tokens / TOKENS_PER_BUCKET))
    partition_fn = partial(_partition_tokens, width=width, buckets=buckets)
    blocks = map_batches(
        documents.select("text"),
        partition_fn,
        "bucket int, tokens binary, owners binary, runs binary",
    )
    counts = map_groups(
        blocks, "bucket", _count_exclusive_in_bucket, "code long, private int"
    )
    return counts.groupBy("code").agg(F.sum("private").alias("private"))


def _compute_signatures(texts: list[bytes], width: int) -> ColumnBatch:
    shingle_sets = compute_shingle_sets(texts, width)
    return {
        "n_shingles": [len(tokens) for tokens in shingle_sets],
        "fingerprint": [xxhash.xxh3_128_digest(tokens) for tokens in shingle_sets],
        "code": [_hash_token_set(tokens) for tokens in shingle_sets],
        "sketch": [sketch(tokens) for tokens in shingle_sets],
    }


def _hash_token_set(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens) - (1 << 63)


def _partition_tokens(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            sets_by_code = {
                _hash_token_set(tokens): tokens.view(np.uint64)
                for tokens in compute_shingle_sets(texts, width)
            }
            tokens = np.concatenate(list(sets_by_code.values()))
            owners = np.repeat(
                np.array(list(sets_by_code), np.int64),
                [len(token_set) for token_set in sets_by_code.values()],
            )

            order = np.argsort(tokens)
            sorted_tokens = tokens[order]
            is_exclusive = np.empty(len(tokens), bool)
            is_exclusive[order] = singleton_mask(sorted_tokens)
            shared_tokens = np.repeat(
                sorted_tokens[
                    run_start_mask(sorted_tokens) & ~singleton_mask(sorted_tokens)
                ],
                2,
            )
            tokens = np.concatenate([tokens[is_exclusive], shared_tokens])
            owners = np.concatenate(
                [owners[is_exclusive], np.full(len(shared_tokens), NOBODY)]
            )
            yield _serialize_blocks(tokens, owners, buckets)


def _serialize_blocks(
    tokens: np.ndarray, owners: np.ndarray, buckets: int
) -> ColumnBatch:
    bucket_ids = (
        (tokens >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, tokens, owners = (
        bucket_ids[order],
        tokens[order].astype(np.uint32),
        owners[order],
    )
    run_offsets = np.flatnonzero(
        np.append(run_start_mask(bucket_ids) | run_start_mask(owners), True)
    )
    block_offsets = np.flatnonzero(np.append(run_start_mask(bucket_ids), True))
    runs_by_block = [
        run_offsets[first : last + 1]
        for first, last in pairwise(np.searchsorted(run_offsets, block_offsets))
    ]
    return {
        "bucket": bucket_ids[block_offsets[:-1]],
        "tokens": [
            tokens[start:stop].tobytes() for start, stop in pairwise(block_offsets)
        ],
        "owners": [owners[offsets[:-1]].tobytes() for offsets in runs_by_block],
        "runs": [
            np.diff(offsets).astype(np.uint32).tobytes() for offsets in runs_by_block
        ],
    }


def _count_exclusive_in_bucket(batches: Iterable[pa.RecordBatch]) -> ColumnBatch:
    codes, entries = _deserialize_blocks(batches)
    entries.view("<u8").ravel().sort()
    owner_indices, tokens = entries.T
    exclusive_counts = np.bincount(
        owner_indices[singleton_mask(tokens)], minlength=len(codes)
    )
    return {
        "code": codes[exclusive_counts > 0],
        "private": exclusive_counts[exclusive_counts > 0],
    }


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's distinct owner codes and its entries as (owner index, token) pairs."""
    dtypes = {"tokens": np.uint32, "owners": np.int64, "runs": np.uint32}
    buffers = {name: bytearray() for name in dtypes}
    for batch in batches:
        for name in dtypes:
            buffers[name] += b"".join(batch[name].to_pylist())
    tokens, owners, run_lengths = (
        np.frombuffer(buffers[name], dtype) for name, dtype in dtypes.items()
    )
    codes, first_runs, owner_indices = np.unique(
        owners, return_index=True, return_inverse=True
    )
    # The same set can arrive from several chunks, so keep only its first run.
    keep_mask = owners == NOBODY
    keep_mask[first_runs] = True

    entries = np.empty((run_lengths[keep_mask].sum(), 2), "<u4")
    entries[:, 0] = np.repeat(
        owner_indices[keep_mask].astype(np.uint32), run_lengths[keep_mask]
    )
    entries[:, 1] = tokens[np.repeat(keep_mask, run_lengths)]
    return codes, entries
