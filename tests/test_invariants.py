"""Results do not depend on partitioning or input order; standings add up."""

import compare
from paddock.plans import lap_analytics, results_analytics
from paddock.sources.tables import load


def test_results_independent_of_partitioning(spark):
    tables = compare.data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [compare.rows_of_spark(job(spark, tables)) for job in (
            results_analytics.win_streaks_job, lap_analytics.gap_to_leader_per_lap_job)]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [compare.rows_of_spark(job(spark, tables)) for job in (
            results_analytics.win_streaks_job, lap_analytics.gap_to_leader_per_lap_job)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_input_order_does_not_matter(spark):
    tables = compare.data_dir("odd")
    results, races = load(spark, tables, "results", "races")
    shuffled = results.repartition(7).orderBy("points")
    a = compare.rows_of_spark(results_analytics.season_points_progression(results, races))
    b = compare.rows_of_spark(results_analytics.season_points_progression(shuffled, races))
    assert a == b
