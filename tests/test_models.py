"""Tests for model performance on holdout days, data leakage and insufficient training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.builders import (
    generate_edge_case_tables,
    create_df,
    january_timestamp,
    raw_row,
    create_df_from_tuples,
    write_inputs,
)
from tests.comparison import records, run_sql
from trendlake.defaults import FIRST_SCORED_DAY
from trendlake.models import next_day, queries, segments, spread, topics
from trendlake.models.features import SNAPSHOT_INPUTS, TEXT_INPUTS
from trendlake.schemas import DAY
from trendlake.sql_definitions import build_sql_definition
from trendlake.warehouse import curation
from trendlake.warehouse.access import DerivedTables


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    tables = generate_edge_case_tables()
    new_video_rows = [
        row | {"video_id": f"new {index % 9}"}
        for index, row in enumerate(tables["raw_statistics"][:300])
    ]
    tables["raw_statistics"] += [
        row
        for row in new_video_rows
        if str(row["trending_date_raw"])[5:10] in ("01-29", "01-30")
    ]
    return write_inputs(tmp_path_factory.mktemp("awkward"), **tables)


def roc_auc(labels: pd.Series, probabilities: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_category_classifier_beats_majority_class_baseline(spark, sample):
    predictions_pdf = (
        queries.predict_video_category(spark, sample)
        .toPandas()
        .dropna(subset="category_id")
    )
    accuracy = (
        predictions_pdf.category_id == predictions_pdf.predicted_category_id
    ).mean()
    assert (
        accuracy >= predictions_pdf.category_id.value_counts(normalize=True).max() + 0.3
    )


def test_survival_model_auc_beats_random_baseline(spark, sample):
    predictions_pdf = queries.predict_chart_survival(spark, sample).toPandas()
    assert roc_auc(predictions_pdf.stays, predictions_pdf.probability) >= 0.6


def test_spread_model_auc_beats_random_baseline(spark, sample):
    predictions_pdf = queries.predict_region_spread(spark, sample).toPandas()
    assert roc_auc(predictions_pdf.reached, predictions_pdf.probability) >= 0.7


def test_views_forecast_beats_naive_baseline(spark, sample):
    predictions_pdf = queries.forecast_video_views(spark, sample).toPandas()
    model_error, naive_error = (
        np.log(forecast / predictions_pdf.next_views).abs().median()
        for forecast in (predictions_pdf.predicted_views, predictions_pdf.views)
    )
    assert model_error <= 0.75 * naive_error


@pytest.mark.parametrize(
    ("query", "examples", "valid"),
    [
        (
            queries.predict_video_category,
            "new_videos",
            "predicted_category_id IN ('10', '12', '12.0', '20', '')",
        ),
        (
            queries.predict_chart_survival,
            "survival_outcomes",
            "probability BETWEEN 0 AND 1",
        ),
        (
            queries.forecast_video_views,
            "next_day_views",
            "predicted_views > 0 AND predicted_views < 1e20",
        ),
        (
            queries.predict_region_spread,
            "spread_outcomes",
            "probability BETWEEN 0 AND 1",
        ),
    ],
)
def test_every_edge_case_example_has_valid_prediction(
    spark, awkward, query, examples, valid
):
    predictions_df = query(spark, awkward)
    expected = run_sql(awkward, build_sql_definition(examples))
    assert expected.num_rows > 0
    assert records(
        predictions_df.where(valid).select(*expected.column_names)
    ) == records(expected)


@pytest.mark.parametrize(
    ("predict", "day"),
    [
        (next_day.predict_survival, DAY),
        (next_day.forecast_views, DAY),
        (spread.predict_spread, "first_day"),
    ],
)
def test_future_data_does_not_leak_into_predictions(spark, sample, predict, day):
    fact_df = DerivedTables(spark, sample).shared_fact(*SNAPSHOT_INPUTS)
    is_future = col(DAY) > FIRST_SCORED_DAY
    perturbed_df = fact_df.where(~is_future | (col("video_id") > "M")).withColumn(
        "views", when(is_future, col("views") * 9).otherwise(col("views"))
    )

    def get_first_day_predictions(df) -> dict:
        predictions = records(
            predict(df, FIRST_SCORED_DAY).where(col(day) == FIRST_SCORED_DAY)
        )
        return {row[:2]: row[-1] for row in predictions}

    before = get_first_day_predictions(fact_df)
    after = get_first_day_predictions(perturbed_df)
    assert after and after == pytest.approx({key: before[key] for key in after})


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    rows = [
        raw_row("a", january_timestamp(30)),
        raw_row("a", january_timestamp(31), views=150),
        raw_row("b", january_timestamp(35), region="kr"),
    ]
    input_dir = write_inputs(tmp_path, raw_statistics=rows)
    day = january_timestamp(30).date()
    assert records(queries.predict_video_category(spark, input_dir)) == [
        ("a", "10", None),
        ("b", "10", None),
    ]
    assert records(queries.predict_chart_survival(spark, input_dir)) == [
        ("a", "us", day, True, 0.5)
    ]
    assert records(queries.forecast_video_views(spark, input_dir)) == [
        ("a", "us", day, 100, 150, 100.0)
    ]
    assert records(queries.predict_region_spread(spark, input_dir)) == [
        ("a", "kr", day, False, 0.5)
    ]
    assert {
        row.topic for row in queries.discover_video_topics(spark, input_dir).collect()
    } == {topics.NO_TOPIC}


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_video_category,
        queries.predict_chart_survival,
        queries.forecast_video_views,
        queries.predict_region_spread,
        queries.segment_channels,
        queries.discover_video_topics,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert records(query(spark, write_inputs(tmp_path))) == []


@pytest.mark.parametrize("sizes", [1, 3, 6])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, sizes):
    rows = [(10**power, 1, 0.1) for power in range(sizes)] + [(1, 1, 0.1)] * 500
    channels_df = create_df_from_tuples(
        spark, rows, "total_views long, total_videos long, avg_engagement_rate double"
    )
    segment_ids = [
        segment
        for *_, segment in records(segments.segment_channels(channels_df).distinct())
    ]
    assert len(segment_ids) == sizes and segment_ids == sorted(segment_ids)
    assert set(segment_ids) == set(range(1, min(sizes, 5) + 1))


def test_topic_model_recovers_synthetic_topics(spark):
    themes = {
        "cook": ["soup", "oven", "salt"],
        "game": ["boss", "level", "speedrun"],
        "pets": ["cat", "dog", "vet"],
    }
    rows = [
        raw_row(
            f"{theme} {n}",
            january_timestamp(1),
            title=f"the {words[n % 3]}",
            tags=",".join(words),
        )
        for theme, words in themes.items()
        for n in range(10)
    ]
    rows += [
        raw_row(f"none {n}", january_timestamp(1), title=f"the unique{n}")
        for n in range(30)
    ]
    fact_df = curation.build_fact_projection(create_df(spark, rows), *TEXT_INPUTS)
    assignments = {
        (video_id.split()[0], *topic)
        for video_id, *topic in records(topics.assign_video_topics(fact_df, topics=3))
    }
    assert sorted(topic for _, topic, _ in assignments) == [topics.NO_TOPIC, 1, 2, 3]
    assert all(
        sorted(terms.split(", ")) == sorted(themes.get(theme, [""]))
        for theme, _, terms in assignments
    )


@pytest.mark.parametrize("videos", [14, 200])
def test_two_balanced_themes_produce_two_topics(spark, videos):
    themes = ["oven salt soup", "boss level speedrun"]
    rows = [
        raw_row(f"v{n}", january_timestamp(1), title=themes[n % 2])
        for n in range(videos)
    ]
    topics_df = topics.assign_video_topics(
        curation.build_fact_projection(create_df(spark, rows), *TEXT_INPUTS)
    )
    topic_sizes = records(topics_df.groupBy("topic", "top_terms").count().drop("topic"))
    assert topic_sizes == [
        ("boss, level, speedrun", videos // 2),
        ("oven, salt, soup", videos // 2),
    ]


@pytest.mark.parametrize("labels", [20, 500])
def test_category_classifier_stays_accurate_with_many_classes(spark, tmp_path, labels):
    rows = [
        raw_row(
            f"{day} {n}",
            january_timestamp(day),
            title=f"clip word{n}",
            category_id=str(n),
        )
        for n in range(labels)
        for day in (1, 30)
    ]
    predictions_df = queries.predict_video_category(
        spark, write_inputs(tmp_path, raw_statistics=rows)
    )
    assert predictions_df.where("category_id = predicted_category_id").count() == labels


@pytest.mark.parametrize("twins", [0, 3])
def test_texts_without_discriminative_terms_have_no_topic(spark, twins):
    rows = [
        raw_row(
            f"v{n}", january_timestamp(1), title="same" if n < twins else f"unique{n}"
        )
        for n in range(20)
    ]
    topics_df = topics.assign_video_topics(
        curation.build_fact_projection(create_df(spark, rows), *TEXT_INPUTS)
    )
    assert [row.topic for row in topics_df.collect()] == [topics.NO_TOPIC] * 20
