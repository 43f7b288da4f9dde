"""Next-hour occupancy forecasts and low-stock risk predictions for each station."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    sqrt,
    try_divide,
)

from dockpulse.catalog import query
from dockpulse.models.hours import station_hours
from dockpulse.models.regression import ProfiledRegression, clip_feature
from dockpulse.sources import parquet, tables
from dockpulse.sources.scratch import new_scratch_path

_RISK_LEVELS = 10_000


def build_change_model() -> ProfiledRegression:
    """Build a regression whose ``prediction`` is the hourly change in a station's mean occupancy."""
    profile_exprs = {
        "change": clip_feature(col("mean") - col("previous_closing")),
        "level": clip_feature(col("mean")),
        "trust": lit(1.0),
    }
    avg_change = col("usual_change")
    wet_fraction = clip_feature(col("previous_wet"))
    mean_reversion = (
        col("usual_level") - col("usual_trust") * _previous_closing_feature()
    )
    return ProfiledRegression(
        LinearRegression(solver="normal", regParam=0.01),
        LinearRegressionModel,
        label=col("mean") - col("previous_mean"),
        profiled=profile_exprs,
        features=[
            *_lag_features(),
            avg_change,
            avg_change * wet_fraction,
            mean_reversion,
        ],
        neutral_labels=[0.0],
    )


def build_risk_model() -> ProfiledRegression:
    """Build a classifier for the ``probability`` that a stocked station runs low in the next hour."""
    low_label = col("low").cast("double")
    occupancy_levels = [
        _previous_closing_feature(),
        _previous_closing_feature() + col("usual_dip"),
        clip_feature(col("previous_lowest")),
    ]
    log_levels = [log1p(greatest(level, lit(0.0))) for level in occupancy_levels]
    return ProfiledRegression(
        LogisticRegression(regParam=1e-4, tol=1e-4),
        LogisticRegressionModel,
        label=low_label,
        profiled={
            "dip": clip_feature(col("lowest") - col("previous_closing")),
            "low": low_label,
        },
        features=[*_lag_features(), col("usual_dip"), col("usual_low"), *log_levels],
        neutral_labels=[0.0, 1.0],
    )


def run_forecast(history: DataFrame, output: str) -> DataFrame:
    """Train and save the model, forecast the holdout set, and write the model and baseline RMSE."""
    hourly_df = station_hours(history)
    model = build_change_model()
    model.train(hourly_df, f"{output}/model")
    forecasts_df = model.apply(hourly_df.filter("held_out"), f"{output}/model").select(
        "station_id",
        "hour_start",
        col("mean").alias("actual"),
        col("previous_mean").alias("previous"),
        (col("previous_mean") + col("prediction")).alias("predicted"),
    )
    forecasts_df = parquet.write_table(forecasts_df, output, "forecasts")

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual")) ** 2))

    metrics_df = forecasts_df.agg(
        count("*").alias("hours"),
        rmse("predicted").alias("model_rmse"),
        rmse("previous").alias("baseline_rmse"),
    )
    parquet.write_table(metrics_df, output, "quality")
    return forecasts_df


def run_risk(history: DataFrame, output: str) -> DataFrame:
    """Train and save the risk model, score the holdout set, and write the evaluation metrics."""
    stocked_df = station_hours(history).filter(~col("previous_low"))
    model = build_risk_model()
    model.train(stocked_df, f"{output}/model")
    risks_df = model.apply(stocked_df.filter("held_out"), f"{output}/model").select(
        "station_id",
        "hour_start",
        col("low").alias("ran_low"),
        vector_to_array(col("probability"))[1].alias("risk"),
    )
    risks_df = parquet.write_table(risks_df, output, "risks")
    parquet.write_table(evaluate_risk_predictions(risks_df), output, "quality")
    return risks_df


def evaluate_risk_predictions(risks_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and calibration metrics from a histogram of the risk scores."""
    positives, negatives = col("low"), col("fine")
    histogram_df = risks_df.groupBy(
        floor(col("risk") * _RISK_LEVELS).alias("level")
    ).agg(
        count_if("ran_low").cast("double").alias("low"),
        count_if(~col("ran_low")).cast("double").alias("fine"),
        F.sum("risk").alias("risk"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    total_hours = F.sum(positives + negatives)
    return histogram_df.withColumn("outranked", negatives_below).agg(
        total_hours.cast("long").alias("hours"),
        try_divide(
            F.sum(positives * col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("roc_area"),
        try_divide(F.sum("risk"), total_hours).alias("mean_risk"),
        try_divide(F.sum(positives), total_hours).alias("low_share"),
    )


def _previous_closing_feature() -> Column:
    return clip_feature(col("previous_closing"))


def _lag_features() -> list[Column]:
    """Return the previous hour's occupancy, trend and weather features."""
    return [
        _previous_closing_feature(),
        clip_feature(col("previous_closing") - col("previous_mean")),
        clip_feature(col("previous_mean") - col("earlier_mean")),
        clip_feature(col("previous_temp")),
        clip_feature(col("previous_wet")),
    ]


@query
def forecast_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-hour occupancy for the last days of history, training on the earlier days."""
    return run_forecast(
        tables.history(spark, data_dir), new_scratch_path(spark, "forecast")
    )


@query
def predict_low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stocked station's next-hour low-stock risk for the last days of history."""
    return run_risk(tables.history(spark, data_dir), new_scratch_path(spark, "risk"))
