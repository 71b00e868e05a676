"""Statistics over short arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty. The array must not contain nulls."""
    sorted_values = F.sort_array(values)
    last_index = F.array_size(values) - 1
    lower, upper = (
        F.get(sorted_values, F.shiftright(i, 1)) for i in (last_index, last_index + 1)
    )
    return (lower + upper) / 2
