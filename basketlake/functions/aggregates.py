"""Mean and standard deviation aggregates whose precision is not limited by decimal scale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    pmod,
    stddev_samp,
    struct,
    try_divide,
    when,
)


def ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null if the count is 0."""
    return try_divide(total.cast("double"), count.cast("double"))


def exact_mean(column: Column | str) -> Column:
    """Compute the mean from the exact sum, since ``avg`` keeps only four extra decimal places."""
    return ratio(F.sum(column), F.count(column))


def sample_deviation(column: Column | str) -> Column:
    """Return the sample stddev: null for fewer than two values, exactly 0 if all are equal."""
    all_equal = (F.count(column) > 1) & (F.min(column) == F.max(column))
    return when(all_equal, 0.0).otherwise(stddev_samp(column))


def mean_sort_key(column: Column | str) -> Column:
    """Build a sort key that orders groups by the exact mean of a decimal with scale up to 3.

    Floating-point error would make equal means such as 0.3 / 3 and 0.1 / 1 compare unequal. The
    key holds the integer quotient in thousandths and 25 fractional digits, which is exact for
    groups of up to 10^12 values.
    """
    total = (F.sum(column) * 1000).cast("decimal(30,0)")
    count = nullif(F.count(column), lit(0)).cast("decimal(13,0)")
    remainder = pmod(total, count)
    return struct((total - remainder) / count, remainder.cast("decimal(24,11)") / count)
