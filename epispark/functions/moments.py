"""Mean, standard deviation and threshold tests on integer counts, free of rounding error.

Small counts often equal the mean plus two standard deviations exactly, where rounding in a floating-point square
root could cause a false or missed alert. Comparing squared integers resolves those boundary cases exactly.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import sqrt, try_divide

from epispark.functions.columns import ColumnOrName, column


def square(count: ColumnOrName) -> Column:
    """Square a count, casting to decimal to avoid overflow."""
    decimal_count = column(count).cast("decimal(19, 0)")
    return decimal_count * decimal_count


@dataclass(frozen=True, eq=False)
class Moments:
    """Summary statistics for a sample of counts: sample size, sum and sum of squares."""

    n: Column
    total: Column
    squares: Column

    def mean(self) -> Column:
        """Return the sample mean."""
        return try_divide(self.total, self.n)

    def deviation(self) -> Column:
        """Return the sample standard deviation, or null for a single observation."""
        return sqrt(try_divide(self._scatter(), self.n * (self.n - 1.0)))

    def exceeded_by(
        self, count: ColumnOrName, num_stddevs: float, min_stddev: float = 0
    ) -> Column:
        """Return true where ``count`` is strictly above the mean plus ``num_stddevs`` standard deviations."""
        if num_stddevs < 0:
            raise ValueError("the number of deviations must not be negative")
        n = self.n.cast("double")
        excess = n * column(count) - self.total
        above_floor = excess > n * (num_stddevs * min_stddev)
        return above_floor & (
            excess * excess * (n - 1) > n * num_stddevs**2 * self._scatter()
        )

    def _scatter(self) -> Column:
        return (self.n * self.squares - square(self.total)).cast("double")
