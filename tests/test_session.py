"""Work folders come from the session's shared checkpoint folder."""

from shelfwise.session import RECOMMENDED_CONF, ensure_checkpoint_dir, shared_dir, work_dir


def test_work_dirs_are_fresh_and_below_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(base + "/job-") and b.startswith(base + "/job-")


def test_checkpoint_dir_is_registered(spark):
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir()


def test_recommended_settings_keep_aqe_and_utc():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
    assert "partitionOverwriteMode" not in " ".join(RECOMMENDED_CONF)
