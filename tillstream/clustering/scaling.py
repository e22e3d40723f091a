"""Feature standardisation, so that no feature dominates because of its scale."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct, when, zeroifnull

from tillstream.clustering.model import Point


@dataclass(frozen=True)
class Scaler:
    """The mean and population standard deviation of each feature. Constant features scale to 0."""

    features: tuple[str, ...]
    means: Point
    deviations: Point

    @classmethod
    def fit(cls, points_df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit the scaler in a single pass, weighting all rows equally."""
        [moments] = points_df.agg(*map(_moments, features)).collect()
        means, stddevs = zip(*moments)
        return cls(tuple(features), means, stddevs)

    def scale(self, points_df: DataFrame) -> DataFrame:
        """Replace the feature columns with their z-scores."""
        return points_df.withColumns(
            {
                name: (col(name).cast("double") - mean) / stddev if stddev else lit(0.0)
                for name, mean, stddev in zip(
                    self.features, self.means, self.deviations
                )
            }
        )

    def unscale(self, point: Point) -> Point:
        """Convert a point from z-scores back to the original feature units."""
        return tuple(
            mean + z_score * stddev
            for z_score, mean, stddev in zip(point, self.means, self.deviations)
        )


def _moments(feature: str) -> Column:
    """Aggregate a feature's mean and standard deviation.

    Constant features get exact values, since scaling would otherwise amplify rounding error.
    """
    value = col(feature).cast("double")
    moments = struct(avg(value).alias("mean"), stddev_pop(value).alias("deviation"))
    constant_moments = struct(
        zeroifnull(F.min(value)).alias("mean"), lit(0.0).alias("deviation")
    )
    return when(F.min(value) < F.max(value), moments).otherwise(constant_moments)
