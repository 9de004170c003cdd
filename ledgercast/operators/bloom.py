"""Dropping the rows that cannot find a partner, before they are shuffled for a join.

The keys become a split-block Bloom filter: one hash picks a block of eight 64-bit words, and another picks one bit
in each word. A block is a row of eight ``bigint`` columns, so the filter is built by one aggregation and applied by
one broadcast join, all in generated code.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgercast.functions.keys import quoted

logger = logging.getLogger(__name__)

WORDS_PER_BLOCK = 8
# These let through about 0.1% and 30% of the other keys. With fewer bits the filter is not worth its broadcast.
BITS_PER_KEY, MIN_BITS_PER_KEY = 16, 4
# A block takes about 100 bytes in an executor's hash table, so this is 200 MB, for up to 256 million keys.
MAX_BLOCKS = 2_000_000


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """All rows whose non-null ``column`` occurs in that of ``keys``, and a few others. An exact join must follow.

    ``keys`` are counted first, so they should be cheap to read. If there are too many for a filter of bounded
    size, only the nulls are dropped.
    """
    name, count = quoted(column), keys.count()
    rows = rows.where(f"{name} IS NOT NULL")
    if count * MIN_BITS_PER_KEY > MAX_BLOCKS * WORDS_PER_BLOCK * 64:
        logger.info("%d values of %s are too many for a Bloom filter", count, column)
        return rows
    blocks = min(
        MAX_BLOCKS, math.ceil((count + 1) * BITS_PER_KEY / (WORDS_PER_BLOCK * 64))
    )

    def hashed(frame: DataFrame) -> DataFrame:
        # Equal numbers of different widths would hash differently.
        first = f"xxhash64(CAST({name} AS STRING))"
        return frame.selectExpr(
            "*", f"pmod({first}, {blocks}) AS _block", f"xxhash64({first}) AS _bits"
        )

    bits = {
        f"_word{word}": f"shiftleft(1L, CAST(shiftright(_bits, {6 * word}) & 63 AS INT))"
        for word in range(WORDS_PER_BLOCK)
    }
    words = (
        hashed(keys)
        .groupBy("_block")
        .agg(*(expr(f"bit_or({bit}) AS {word}") for word, bit in bits.items()))
    )
    all_set = " AND ".join(f"({word} & {bit}) != 0" for word, bit in bits.items())
    return (
        hashed(rows)
        .join(broadcast(words), "_block")
        .where(all_set)
        .selectExpr(*map(quoted, rows.columns))
    )
