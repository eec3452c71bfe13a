"""Tests for the physical plan properties that the jobs rely on to scale."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedbrief.jobs.collect import article_store_table
from feedbrief.jobs.maintain import load_store
from feedbrief.operators.joins import broadcast_if_small, skew_safe_join
from feedbrief.plans import analysis, collection, reports, snapshots, store
from feedbrief.queries.dataset import Dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_daily_articles_cleans_matches_and_shuffles_once_without_python_udfs(
    spark, sample, plan_of
):
    dataset = Dataset(spark, sample)
    plan = plan_of(
        collection.build_daily_articles(dataset["feed_entries"], dataset.rules())
    )
    assert plan.count(") Exchange") == 1
    assert plan.count("regexp_replace(coalesce(summary_raw") == 1
    assert plan.count("botnet") == 1
    assert "Python" not in plan


def test_language_detection_runs_once_per_summary(spark, sample):
    n_detected = spark.sparkContext.accumulator(0)

    @arrow_udf("string")
    def counting_detector(texts: pa.Array) -> pa.Array:
        n_detected.add(len(texts))
        return pa.repeat("en", len(texts))

    dataset = Dataset(spark, sample)
    analysis.briefing_articles(
        dataset["report_rows"], counting_detector, dataset["translations"]
    ).toArrow()
    assert n_detected.value == dataset["report_rows"].count()


def test_translation_join_does_not_shuffle_english_bodies(spark, sample, many_tasks):
    dataset = Dataset(spark, sample)
    articles_df = analysis.briefing_articles(
        dataset["report_rows"], dataset.detector(), dataset["translations"]
    )
    branches = articles_df._jdf.queryExecution().executedPlan().initialPlan().children()
    non_hangul_plan, hangul_plan = (branches.apply(i).toString() for i in range(2))
    assert "Exchange" not in non_hangul_plan and "NOT RLIKE" in non_hangul_plan
    assert "SortMergeJoin" in hangul_plan and "Filter RLIKE" in hangul_plan


def test_payloads_without_duplicates_are_not_shuffled(spark, sample, many_tasks):
    dataset = Dataset(spark, sample)
    deduped_df = snapshots.get_registered_snapshots(
        dataset["feed_payloads"], dataset["feeds"]
    )
    unique_plan, duplicates_plan, _ = (
        deduped_df._jdf.queryExecution().executedPlan().toString().split("FileScan")
    )
    assert "hashpartitioning" not in unique_plan and "LeftSemi" in duplicates_plan


def test_snapshot_table_is_scanned_once_and_not_shuffled(spark, sample, many_tasks):
    dataset = Dataset(spark, sample)
    deduped_df = snapshots.get_registered_snapshots(
        dataset.snapshots(), dataset["feeds"]
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "hashpartitioning" not in plan


def test_stories_are_partially_deduplicated_before_shuffle(spark, sample, plan_of):
    plan = plan_of(
        store.deduplicate_stories(Dataset(spark, sample)["articles"]).select(
            "article_id"
        )
    )
    assert "row_number(), 1, Partial" in plan
    assert "summary" not in plan


def test_store_reads_prune_date_partitions(spark, sample, tmp_path):
    load_store(Dataset(spark, sample)["articles"], str(tmp_path))
    # Deliberately corrupt this partition so that the queries fail if they read it.
    (tmp_path / "collection_date=2024-02-25" / "broken.parquet").write_text(
        "not Parquet"
    )
    articles_table = article_store_table(spark, str(tmp_path))
    assert (
        reports.build_weekly_report(articles_table.read(), date(2024, 3, 4)).count() > 0
    )
    assert articles_table.read([date(2024, 2, 26)]).count() > 0


def test_skew_safe_join_splits_hot_key_when_lookup_is_aggregated(
    spark, set_conf, plan_of
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 'hot', string(id)) AS k"
    )
    joined_df = skew_safe_join(
        df, df.groupBy("k").agg(F.min("id").alias("first")), ["k"]
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_broadcast_if_small_respects_max_rows(spark, many_tasks, plan_of):
    df, lookup_df = spark.range(100), spark.range(10)
    assert "BroadcastHashJoin" in plan_of(
        df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    over_limit_df = df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    assert "Broadcast" not in plan_of(over_limit_df)
    assert over_limit_df.count() == 10
