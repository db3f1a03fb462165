"""Session helpers: the shared staging folder and fresh scratch names."""

from __future__ import annotations

from kilnworks.session import RECOMMENDED_CONF, checkpoint_root, scratch_path


def test_scratch_paths_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "stage"), scratch_path(spark, "stage")
    assert a != b and a.startswith(root + "/kilnworks/stage-")


def test_recommended_settings_keep_the_web_ui_off_and_time_in_utc():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"


def test_missing_checkpoint_root_is_an_error():
    class NoCheckpoint:
        class sparkContext:
            @staticmethod
            def getCheckpointDir():
                return None

        class conf:
            @staticmethod
            def get(key, default=None):
                return default

    import pytest
    with pytest.raises(RuntimeError):
        checkpoint_root(NoCheckpoint())
