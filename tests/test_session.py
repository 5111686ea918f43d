"""Session settings and working folders."""

from __future__ import annotations

from logweave.session import JOB_SETTINGS, checkpoint_root, configure, new_work_dir, spread_for_cpu


def test_configure_sets_utc_and_adaptive_execution(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    configure(spark)
    for key, value in JOB_SETTINGS.items():
        assert spark.conf.get(key) == value


def test_work_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second and first.startswith(root.rstrip("/") + "/job-")


def test_small_inputs_are_spread_over_the_cores(spark):
    one = spark.range(10).coalesce(1)
    assert spread_for_cpu(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(100).repartition(spark.sparkContext.defaultParallelism + 2)
    assert spread_for_cpu(many) is many
