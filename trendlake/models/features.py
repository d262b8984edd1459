"""Feature expressions and a binary classifier shared by several models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    log1p,
    transform,
    unix_date,
    unix_seconds,
    when,
)

from trendlake.analytics.tags import TAG_INPUT_COLUMNS, row_tags
from trendlake.functions.numbers import clamp
from trendlake.functions.text import words
from trendlake.functions.times import SECONDS_PER_DAY, instant
from trendlake.schemas import API_SOURCE, DAY
from trendlake.sources.scratch import cut_lineage
from trendlake.warehouse.curation import INGESTED_AT_COLUMN

# Fact table columns required for a video's text features and daily snapshot features.
TEXT_INPUTS = ("title", "description", *TAG_INPUT_COLUMNS)
SNAPSHOT_INPUTS = (
    INGESTED_AT_COLUMN,
    "source",
    "publish_time",
    "views",
    "engagement_rate",
)


def video_terms() -> Column:
    """Return the words in a row's title, description and tags, plus each whole tag as ``#tag``."""
    text = concat_ws(" ", "title", "description", array_join(row_tags(), " "))
    return concat(words(text), transform(row_tags(), lambda tag: concat(lit("#"), tag)))


def time_of_day() -> Column:
    """Return the snapshot time as a fraction of the day (0 to 1). Historical rows lack one and default to noon."""
    day_fraction = unix_seconds(INGESTED_AT_COLUMN) / SECONDS_PER_DAY - unix_date(DAY)
    return when(F.col("source") == API_SOURCE, clamp(day_fraction, 0.0, 1.0)).otherwise(
        0.5
    )


def age_in_days() -> Column:
    """Return the days from publication to the snapshot (at least one hour), or null if the publish time is unknown."""
    publish_epoch_days = unix_seconds(instant(F.col("publish_time"))) / SECONDS_PER_DAY
    age = unix_date(DAY) + time_of_day() - publish_epoch_days
    return when(age > -1, greatest(age, lit(1 / 24)))


def log_views() -> Column:
    return log1p(greatest("views", lit(0)))


def engagement() -> Column:
    """Return the engagement rate, clamped to limit outliers and scaled by 10."""
    return clamp(F.col("engagement_rate"), 0.0, 0.5) * 10


def numeric_vector(cols: Sequence[Column]) -> Column:
    """Assemble columns into a feature vector, filling nulls with 0."""
    return array_to_vector(
        array(*(coalesce(col.cast("double"), lit(0.0)) for col in cols))
    )


def with_probability(
    train_df: DataFrame, test_df: DataFrame, label_col: str
) -> DataFrame:
    """Fit a logistic regression of the boolean ``label_col`` on ``features`` and add ``probability`` to ``test_df``.

    The probability defaults to 0.5 if the training data has fewer than two classes. Features should be roughly
    unit scale: standardization is disabled because it would weaken the regularization of sparse binary features.
    """
    labelled = cut_lineage(
        train_df.select("features", F.col(label_col).cast("double").alias("label"))
    )
    if labelled.select("label").distinct().count() < 2:
        return test_df.withColumn("probability", lit(0.5))
    model = LogisticRegression(regParam=0.0005, standardization=False, tol=1e-3).fit(
        labelled
    )
    return model.transform(test_df).withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    )
