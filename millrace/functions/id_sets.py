"""Exact, mergeable sets of 64-bit ids, stored as rows of bitmaps.

Ids are bucketed into blocks of 64 consecutive values, and each id maps to one bit of its block's
bitmap. A set has one row per non-empty block. Union is ``bit_or`` per block, and because blocks
are disjoint, their cardinalities can be summed.

Unlike an array per group, row size is constant, a large set is distributed across all tasks, and
the aggregation stays in generated code. Dense ids need up to 64 times fewer rows than one row per
id; sparse ids never need more.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    lit,
    sequence,
    shiftleft,
    shiftright,
    transform,
)

from millrace.functions import ColumnOrName, as_column


def id_block(id_col: ColumnOrName) -> Column:
    """Return the block number of an id. Include it in the grouping keys."""
    return shiftright(id_col, 6)


def collect_bits(id_col: ColumnOrName) -> Column:
    """Aggregate the ids of one block into a 64-bit bitmap."""
    position = as_column(id_col).bitwiseAND(63).cast("int")
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), position))


def set_size(bitmap: ColumnOrName) -> Column:
    """Aggregate bitmaps into a distinct id count. Each row must hold a different block."""
    return F.sum(bit_count(bitmap))


def bitmap_to_ids(block: ColumnOrName, bitmap: ColumnOrName) -> Column:
    """Decode one block's bitmap into an array of ids."""
    positions = F.filter(
        sequence(lit(0), lit(63)), lambda pos: bit_get(bitmap, pos) == 1
    )
    return transform(positions, lambda pos: shiftleft(block, 6) + pos)
