"""Next-day predictions for trending videos: chart survival and view count."""

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    exp,
    lag,
    lead,
    lit,
    log,
    log1p,
    row_number,
    try_divide,
    when,
)

from trendlake.functions.numbers import clamp
from trendlake.models import features
from trendlake.schemas import API_SOURCE, DAY, FACT_KEY
from trendlake.sources.scratch import cut_lineage, materialize

# Log growth is clamped to this range so that counter resets and outliers cannot distort the fit.
GROWTH_RANGE = (-0.25, 1.5)


def build_daily_examples(fact: DataFrame) -> DataFrame:
    """Return one example per fact row, with ``features`` from the video's history and the next day's ``next_views``.

    Views tend to follow a power law in video age. The main features are therefore the change in log age up to noon
    the next day, and that change multiplied by the exponent observed since the video's previous snapshot.
    A video has at most one row per region and day, which bounds the size of the window partitions.
    """
    video_window = Window.partitionBy("video_id").orderBy(DAY)
    video_features = {
        "age": features.age_in_days(),
        "ahead": 1.5 - features.time_of_day(),
        "days_since_launch": datediff(DAY, F.min(DAY).over(video_window)),
        "regions_today": count("*").over(
            video_window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
        "peak_log_views": F.max(features.log_views()).over(video_window),
    }
    region_window = Window.partitionBy("video_id", "region").orderBy(DAY)
    df = fact.withColumns(video_features).withColumns(
        {
            "days_on_chart": row_number().over(region_window),
            "pause": datediff(DAY, lag(DAY).over(region_window)),
            "last_growth": log("views") - log(lag("views").over(region_window)),
            "last_ageing": log("age") - log(lag("age").over(region_window)),
            "next_views": when(
                datediff(lead(DAY).over(region_window), DAY) == 1,
                lead("views").over(region_window),
            ),
        }
    )
    age = col("age")
    days_on_chart = col("days_on_chart")
    log_growth = clamp(col("last_growth"), *GROWTH_RANGE)
    log_age_delta = log1p(col("ahead") / age)
    exponent = clamp(try_divide(log_growth, col("last_ageing")), 0.0, 2.0)
    feature_cols = [
        log_age_delta,
        log_age_delta * exponent,
        when(exponent.isNull(), log_age_delta),
        col("ahead") / days_on_chart,
        log_growth / col("pause"),
        log_growth <= 0,
        days_on_chart == 1,
        log(days_on_chart),
        log(days_on_chart) ** 2,
        col("pause") > 1,
        log1p(age),
        age.isNull(),
        log1p("days_since_launch"),
        log("regions_today"),
        col("peak_log_views"),
        features.log_views(),
        features.engagement(),
        col("source") == API_SOURCE,
    ]
    return df.select(
        *FACT_KEY,
        "views",
        "next_views",
        features.numeric_vector(feature_cols).alias("features")
    )


def _train_test_split(
    examples: DataFrame, first_scored_day: date
) -> tuple[DataFrame, DataFrame]:
    """Split by date into train and test sets. Drop the day before the test period, as its labels would leak."""
    day = col(DAY)
    return examples.where(day < first_scored_day - timedelta(days=1)), examples.where(
        day >= first_scored_day
    )


def predict_survival(fact: DataFrame, first_scored_day: date) -> DataFrame:
    """Predict the probability that a video ``stays`` on its chart. Skip days with no next-day chart to label them."""
    df = cut_lineage(build_daily_examples(fact))
    labelled_days = materialize(
        df.select("region", date_sub(DAY, 1).alias(DAY)).distinct()
    )
    examples = df.join(labelled_days, ["region", DAY]).withColumn(
        "stays", col("next_views").isNotNull()
    )
    predictions = features.with_probability(
        *_train_test_split(examples, first_scored_day), "stays"
    )
    return predictions.select(*FACT_KEY, "stays", "probability")


def forecast_views(
    fact: DataFrame,
    first_scored_day: date,
    growth_range: tuple[float, float] = GROWTH_RANGE,
) -> DataFrame:
    """Forecast next-day views with a ridge regression of log growth, fitted in a single pass over the examples.

    Observed and predicted log growth are clamped to ``growth_range``: by default 0.78 to 4.5 times today's views.
    """
    examples = cut_lineage(
        build_daily_examples(fact).where((col("views") > 0) & (col("next_views") > 0))
    )
    train_df, test_df = _train_test_split(examples, first_scored_day)
    log_growth = clamp(log("next_views") - log("views"), *growth_range)
    min_growth, max_growth = train_df.agg(F.min(log_growth), F.max(log_growth)).first()
    if min_growth == max_growth:
        predictions = test_df.withColumn("prediction", lit(min_growth or 0.0))
    else:
        model = LinearRegression(solver="normal", regParam=0.001).fit(
            train_df.withColumn("label", log_growth)
        )
        predictions = model.transform(test_df)
    predicted_views = col("views") * exp(clamp(col("prediction"), *growth_range))
    return predictions.select(
        *FACT_KEY, "views", "next_views", predicted_views.alias("predicted_views")
    )
