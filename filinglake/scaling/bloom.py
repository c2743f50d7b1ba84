"""A split-block Bloom filter as a table, for keys that are too many to broadcast themselves.

After Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007). A key picks one block, which
is one row of the table, and one bit in each of the block's words. So building the filter is an aggregation, probing it
is a broadcast join, and both are generated code.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.columns import sql_name

WORDS_PER_BLOCK = 8
# With so many keys in a block, about one other key in a thousand passes, and about one in three.
KEYS_PER_BLOCK, MOST_KEYS_PER_BLOCK = 32, 128


def bloom_semi_join(
    rows: DataFrame, wanted: DataFrame, key: str, max_blocks: int
) -> DataFrame:
    """Without shuffling ``rows``: all of them whose ``key`` is in ``wanted``, and a few others.

    At most ``max_blocks`` rows of 72 bytes are broadcast. If they would be too full to help, all rows are returned.
    """
    keys = wanted.count()
    blocks = min(max(1, math.ceil(keys / KEYS_PER_BLOCK)), max_blocks)
    if keys >= blocks * MOST_KEYS_PER_BLOCK:
        return rows
    block = F.expr(f"pmod(xxhash64({sql_name(key)}), {blocks})")
    bits = {
        f"bloom_word_{word}": F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(1, {sql_name(key)}), {6 * word}) & 63))"
        )
        for word in range(WORDS_PER_BLOCK)
    }
    # Equal numbers of different types have different hashes.
    alike = wanted.select(wanted[key].try_cast(rows.schema[key].dataType).alias(key))
    table = alike.groupBy(block.alias("bloom_block")).agg(
        *(F.bit_or(bit).alias(word) for word, bit in bits.items())
    )
    tests = (F.col(word).bitwiseAND(bit) != 0 for word, bit in bits.items())
    return rows.join(
        F.broadcast(table),
        reduce(and_, tests, block == F.col("bloom_block")),
        "left_semi",
    )
