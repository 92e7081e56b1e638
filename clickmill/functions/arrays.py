"""Constant arrays and binary search in sorted arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def constant_array(json_text: str, element_type: DataType) -> Column:
    """Build an array literal from a JSON string.

    The optimizer folds it to a constant once, whereas `lit` builds one expression per element.
    """
    return F.from_json(F.lit(json_text), ArrayType(element_type))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def count_below(
    sorted_array: Column, value: Column, max_size: int, inclusive: bool = False
) -> Column:
    """Count the elements of a sorted array less than `value` (or equal to it, if `inclusive`).

    Binary search takes log2(`max_size`) comparisons; `max_size` must be at least the array length.
    """
    strides = F.lit(
        [1 << bit for bit in reversed(range(max(max_size, 1).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(position: Column, stride: Column) -> Column:
            element = F.get(sorted_array, position + stride - 1)
            is_below = element <= target if inclusive else element < target
            return F.when(is_below, position + stride).otherwise(position)

        return F.aggregate(strides, F.lit(0), advance)

    return let(value, binary_search)


def array_median(values: Column) -> Column:
    """Return the exact median of an array with no null elements, or null if it is empty."""
    sorted_array = F.sort_array(values)
    size = F.size(values)
    lower = F.get(sorted_array, F.shiftright(size - 1, 1)).cast("double")
    return (lower + F.get(sorted_array, F.shiftright(size, 1))) / 2
