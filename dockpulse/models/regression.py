"""Regression models on hourly station data, with per-station daily profiles as features.

To prevent target leakage, every feature comes from earlier hours or from a profile computed before
the holdout cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from dockpulse.sources import parquet
from dockpulse.sources.scratch import cached

# Smoothing pseudo-count: each profile mean includes this many extra zero-valued hours.
_PRIOR_HOURS = 2.0
_PROFILE_KEYS = ["station_id", "hour_of_day", "weekend"]


@dataclass(frozen=True)
class ProfiledRegression:
    """A single regression for all stations, using profile means by station, hour and day type.

    Attributes:
        profiled: Named expressions to average in the profile.
        features: Feature expressions, which may reference profile means as ``usual_<name>``.
        neutral_labels: Labels that each get a synthetic all-zero training example, so the fit is
            well defined even with very little history.
    """

    estimator: Estimator
    model_type: type[Model]
    label: Column
    profiled: Mapping[str, Column]
    features: Sequence[Column]
    neutral_labels: list[float]

    def train(self, hourly_df: DataFrame, model_dir: str) -> None:
        """Fit the profile and regression on the training split and save them to ``model_dir``."""
        train_df = hourly_df.filter(~col("held_out"))
        sum_exprs = [
            F.sum(expr).alias(f"{name}_sum") for name, expr in self.profiled.items()
        ]
        profile_df = train_df.groupBy(*_PROFILE_KEYS).agg(
            count("*").alias("hours_seen"), *sum_exprs
        )
        profile_df = parquet.write_table(profile_df, model_dir, "profile")

        examples_df = self._described(train_df, profile_df).select(
            "features", self.label.alias("label")
        )
        synthetic_df = hourly_df.sparkSession.range(1, numPartitions=1).select(
            array_to_vector(array_repeat(lit(0.0), len(self.features))).alias(
                "features"
            ),
            explode(lit(self.neutral_labels)).alias("label"),
        )
        with cached(examples_df.unionByName(synthetic_df)) as all_examples_df:
            model = self.estimator.fit(all_examples_df)
        model.write().overwrite().save(f"{model_dir}/regression")

    def apply(self, hourly_df: DataFrame, model_dir: str) -> DataFrame:
        """Load the model from ``model_dir`` and add its prediction columns."""
        profile_df = hourly_df.sparkSession.read.parquet(f"{model_dir}/profile")
        model = self.model_type.load(f"{model_dir}/regression")
        return model.transform(self._described(hourly_df, profile_df))

    def _described(self, hourly_df: DataFrame, profile_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector, shrinking profile means with few observations toward zero.

        Training rows use leave-one-out means; otherwise each row's target would leak into its own
        features and the regression would overfit to the profile.
        """

        def leave_one_out_sum(total_col: str, row_value: Column) -> Column:
            return coalesce(total_col, lit(0)) - when(col("held_out"), 0).otherwise(
                row_value
            )

        smoothed_count = leave_one_out_sum("hours_seen", lit(1)) + _PRIOR_HOURS
        profile_means = {
            f"usual_{name}": leave_one_out_sum(f"{name}_sum", expr) / smoothed_count
            for name, expr in self.profiled.items()
        }
        feature_vector = array_to_vector(array(*self.features))
        return (
            hourly_df.join(profile_df, _PROFILE_KEYS, "left")
            .withColumns(profile_means)
            .withColumn("features", feature_vector)
        )


def clip_feature(value: Column, limit: float = 100.0) -> Column:
    """Fill nulls with 0 and clip to ``[-limit, limit]`` so bad readings cannot dominate the fit."""
    return greatest(least(coalesce(value, lit(0.0)), lit(limit)), lit(-limit))
