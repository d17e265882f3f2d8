"""Numeric helpers: the two rounding modes for the mart's daily mean, and defaults for null counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.columns import as_column


def zero_if_missing(value: Column | str) -> Column:
    return F.coalesce(as_column(value), F.lit(0))


def ratio_half_up(total: Column | str, count: Column | str) -> Column:
    """Return the exact quotient of two positive counts, rounded half-up to two decimals.

    Integer arithmetic avoids double rounding: a decimal average rounds 202/201 to 1.0050 and then to 1.01.
    """
    total, count = as_column(total), as_column(count)
    return F.call_function("div", total * 200 + count, count * 2) / 100


def round_half_even(value: Column | str) -> Column:
    """Round a double to two decimals the way NumPy does: scale, round half to even, scale back.

    Spark's ``round`` and ``bround`` use the value's decimal string representation and differ from this on some ties.
    """
    return F.rint(as_column(value) * 100) / 100


def pairwise_mean(array_sql: str) -> Column:
    """Return the mean of a SQL array of doubles, bit-for-bit identical to NumPy's, or 0 if the array is empty.

    Uses pairwise summation. Blocks of more than 128 values are split in half at a multiple of eight, and the two
    partial sums are added. Smaller blocks are summed in eight interleaved lanes, which are combined as a tree before
    the remaining values are added. A block's ``joins`` field is the number of merges to perform after its sum is
    pushed onto the stack.
    """
    split_index = "int(size(part.terms) div 16 * 8)"
    aligned_size = "int(size(part.terms) div 8 * 8)"
    split_blocks = f"""flatten(transform(parts, part -> IF(size(part.terms) <= 128, array(part), array(
        named_struct('terms', slice(part.terms, 1, {split_index}), 'joins', 0),
        named_struct('terms', slice(part.terms, {split_index} + 1, size(part.terms)), 'joins', part.joins + 1)))))"""
    blocks = f"""aggregate(array_repeat(0, int(log2(size({array_sql}) / 32 + 1))),
        array(named_struct('terms', {array_sql}, 'joins', 0)), (parts, level) -> {split_blocks})"""
    a, b, c, d, e, f, g, h = (
        f"aggregate(filter(part.terms, (term, at) -> at < {aligned_size} AND at % 8 = {lane}), 0D, (sum, term) -> sum + term)"
        for lane in range(8)
    )
    lane_total = f"(({a} + {b}) + ({c} + {d})) + (({e} + {f}) + ({g} + {h}))"
    block_sum = f"aggregate(slice(part.terms, {aligned_size} + 1, 8), {lane_total}, (sum, term) -> sum + term)"
    push_and_merge = f"""aggregate(array_repeat(0, part.joins), concat(array({block_sum}), stack),
        (sums, due) -> concat(array(sums[1] + sums[0]), slice(sums, 3, size(sums))))"""
    total = f"aggregate({blocks}, CAST(array() AS array<double>), (stack, part) -> {push_and_merge})[0]"
    return F.expr(f"IF(size({array_sql}) > 0, {total} / size({array_sql}), 0D)")
