"""Dyadic decomposition of rank ranges, to allow equi-joins and pre-aggregation.

Ranks are grouped into aligned blocks of 1, 2, 4, ... ranks. A rank belongs to one block of each
size, and a range decomposes into at most two blocks of each size. A rank is in a range if and only
if they share a block, and that block is unique. Both join sides grow by a factor logarithmic in the
number of ranks, whereas a range join would pair every range with every rank inside it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _block_id(height: Column, index: Column) -> Column:
    """Return a unique id for the ``index``-th block of ``2 ** height`` ranks."""
    return index * 64 + height


def _block_heights(max_rank: int) -> Column:
    return F.sequence(F.lit(0), F.lit(max(max_rank.bit_length() - 1, 0)))


def _shift_right(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value.cast("long"), num_bits)


def blocks_containing(rank: Column, max_rank: int) -> Column:
    """Return an array of the blocks containing ``rank``, which ranges from 1 to ``max_rank``."""
    return F.transform(
        _block_heights(max_rank),
        lambda height: _block_id(height, _shift_right(rank - 1, height)),
    )


def blocks_covering(lower: Column, upper: Column, max_rank: int) -> Column:
    """Return an array of disjoint blocks covering exactly the range ``lower < rank <= upper``."""
    end = F.least(upper, F.lit(max_rank))

    def get_boundary_blocks(height: Column) -> Column:
        """Return the range's outermost blocks at this height, unless a larger block covers them."""
        first = _shift_right(lower - 1, height) + 1
        last = _shift_right(end, height) - 1
        return F.array(
            F.when((first <= last) & (first % 2 == 1), _block_id(height, first)),
            F.when((first <= last) & (last % 2 == 0), _block_id(height, last)),
        )

    return F.array_compact(
        F.flatten(F.transform(_block_heights(max_rank), get_boundary_blocks))
    )
