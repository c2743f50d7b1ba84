"""Pack tokenized documents into fixed-length training sequences, splitting only documents that cannot fit.

Documents are hash-partitioned into pools, so each pool follows the corpus's length distribution regardless of input
order or skew. One task tokenizes a pool and packs it by bin completion. Packing pools independently wastes about half
a sequence per pool, out of the thousands that a pool fills; :func:`repack_underfull` recovers most of that.
"""

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.llm.batches import (
    ColumnBatch,
    rows_to_columns,
    map_batches,
    map_groups,
    iter_text_chunks,
)
from filinglake.llm.bin_completion import bin_count_lower_bound, solve_bin_packing
from filinglake.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from filinglake.scaling.joins import union_all
from filinglake.scratch import materialize

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, room long"
PIECES_PER_BATCH = 1024


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Sequences hold ``capacity`` tokens, and ``end_id`` terminates each document.

    A pool has about ``pool_documents`` documents. The solver tries at most ``max_steps`` completions per pool; with
    None, it runs until the pool's packing is proven optimal. :func:`compute_optimality_gap` gives an upper bound on
    the extra sequences caused by these two limits.
    """

    capacity: int = 2048
    end_id: int = 0
    pool_documents: int = 8192
    max_steps: int | None = 30_000


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece with its position in a sequence.

    Only documents longer than a sequence are split, into full-length pieces and a remainder. Columns: ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids`` (little-endian uint32 token
    ids), ``sequence_id`` (not consecutive), ``offset`` (in the sequence, contiguous from 0) and ``room`` (the
    sequence's unused capacity).

    A null or empty text yields only the end token, very long texts are not truncated, and empty input returns no rows.
    Every row is packed, even if its id is null or duplicated. The result does not depend on the input's order or
    partitioning. ``tokenizer_file`` is read on the driver and defaults to ``word_bpe_49k.json`` in the directory given
    by the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    encoder = documents.sparkSession.sparkContext.broadcast(
        TextEncoder(path.read_text(encoding="utf-8"))
    )
    num_pools = max(1, math.ceil(documents.count() / packing.pool_documents))
    partitioned_df = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_pools)).cast("int")
        )
        .repartitionById(num_pools, "pool")
        .sortWithinPartitions("pool", "doc_id", "text")
    )

    def pack_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for pool, pieces in groupby(
            _tokenize_and_split(batches, encoder.value, packing), itemgetter("pool")
        ):
            yield from _sequences_to_batches(
                _fill_sequences(pieces, packing), count(pool << 32), packing.capacity
            )

    return map_batches(partitioned_df, pack_pools, PIECES_SCHEMA)


def repack_underfull(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Repack underfull sequences across pools, given the persisted output of :func:`pack_documents`.

    Full sequences are not moved. The others are hashed by sequence id into new pools. Each pool keeps its layout unless
    the solver finds one with no more sequences, so the sequence count never grows. This repeats as long as each pass
    at least halves the number of pools. Only ``sequence_id``, ``offset`` and ``room`` change, and ``length`` is the
    only other required column. All rows are preserved, and empty input returns no rows.
    """
    full_dfs = []
    previous_num_pools = math.inf
    repack = partial(_repack_pool, packing=packing)
    while True:
        underfull_df = pieces.filter("room > 0")
        num_pieces, unused_capacity = underfull_df.selectExpr(
            "count(*)", "coalesce(sum(IF(offset = 0, room, 0)), 0)"
        ).first()
        num_pools = math.ceil(num_pieces / packing.pool_documents)
        if unused_capacity < packing.capacity or 2 * num_pools > previous_num_pools:
            return union_all([*full_dfs, pieces])
        full_dfs.append(pieces.filter("room = 0"))
        pooled_df = underfull_df.selectExpr(
            f"pmod(xxhash64(sequence_id, {num_pools}), {num_pools}) AS pool",
            "struct(*) AS piece",
        )
        pieces = materialize(
            map_groups(
                pooled_df, "pool", repack, pooled_df.drop("pool").schema.toDDL()
            ).select("piece.*")
        )
        previous_num_pools = num_pools


def compute_optimality_gap(
    pieces: DataFrame, capacity: int = PackingConfig.capacity
) -> tuple[int, int]:
    """Return a lower bound on the sequences needed to pack ``pieces``, and how many more the current packing uses."""
    length_counts = (
        pieces.groupBy("length")
        .agg(F.count("*"), F.count_if(F.col("offset") == 0))
        .collect()
    )
    lower_bound = bin_count_lower_bound(
        {length: num_pieces for length, num_pieces, _ in length_counts}, capacity
    )
    return (
        lower_bound,
        sum(num_sequences for _, _, num_sequences in length_counts) - lower_bound,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``offsets``, in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, packing: PackingConfig
) -> Iterator[dict]:
    token_size = TOKEN_ID_DTYPE.itemsize
    end_token = packing.end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            for metadata, encoded in zip(
                batch.drop_columns("text")[rows].to_pylist(), encoder.encode(texts)
            ):
                token_bytes = encoded + end_token
                for piece_index, start in enumerate(
                    range(0, len(token_bytes) // token_size, packing.capacity)
                ):
                    ids = token_bytes[
                        start * token_size : (start + packing.capacity) * token_size
                    ]
                    yield {
                        **metadata,
                        "piece": piece_index,
                        "start": start,
                        "length": len(ids) // token_size,
                        "ids": ids,
                    }


def _fill_sequences(
    pieces: Iterable[dict], packing: PackingConfig
) -> Iterator[list[dict]]:
    """Yield full-length pieces immediately and buffer the rest. A pool skewed by duplicate rows is packed in chunks."""
    buffer = []
    for piece in pieces:
        if piece["length"] == packing.capacity:
            yield [piece]
            continue
        buffer.append(piece)
        if len(buffer) == 2 * packing.pool_documents:
            yield from _pack_pieces(buffer, packing)
            buffer = []
    yield from _pack_pieces(buffer, packing)


def _pack_pieces(pieces: list[dict], packing: PackingConfig) -> Iterator[list[dict]]:
    pieces_by_length = defaultdict(list)
    for piece in reversed(pieces):
        pieces_by_length[piece["length"]].append(piece)
    for lengths in solve_bin_packing(
        [piece["length"] for piece in pieces], packing.capacity, packing.max_steps
    ):
        yield [pieces_by_length[length].pop() for length in lengths]


def _repack_pool(
    batches: Iterable[pa.RecordBatch], packing: PackingConfig
) -> ColumnBatch:
    """Repack one pool, reusing its existing sequence ids because they cannot collide with another pool's."""
    pieces = sorted(
        pa.Table.from_batches(batches)["piece"].to_pylist(),
        key=itemgetter("sequence_id", "offset"),
    )
    sequence_ids = [piece["sequence_id"] for piece in pieces if piece["offset"] == 0]
    sequences = list(_pack_pieces(pieces, packing))
    if len(sequences) <= len(sequence_ids):
        pieces = [
            piece
            for sequence_with_id in zip(sequences, sequence_ids)
            for piece in _assign_offsets(*sequence_with_id, packing.capacity)
        ]
    return {"piece": pieces}


def _assign_offsets(
    sequence: list[dict], sequence_id: int, capacity: int
) -> Iterator[dict]:
    offset = 0
    unused_capacity = capacity - sum(piece["length"] for piece in sequence)
    for piece in sequence:
        yield {
            **piece,
            "sequence_id": sequence_id,
            "offset": offset,
            "room": unused_capacity,
        }
        offset += piece["length"]


def _sequences_to_batches(
    sequences: Iterable[list[dict]], sequence_ids: Iterable[int], capacity: int
) -> Iterator[ColumnBatch]:
    rows = []
    for sequence, sequence_id in zip(sequences, sequence_ids):
        rows += _assign_offsets(sequence, sequence_id, capacity)
        if len(rows) >= PIECES_PER_BATCH:
            yield rows_to_columns(rows)
            rows = []
    if rows:
        yield rows_to_columns(rows)
