"""Tests for temporary Spark configuration overrides."""

import pytest

from workgauge.session import changed_setting

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_overridden_config_is_restored_even_after_error(spark):
    with changed_setting(spark, CONFIG_KEY, "10"):
        with pytest.raises(RuntimeError), changed_setting(spark, CONFIG_KEY, "20"):
            assert spark.conf.get(CONFIG_KEY) == "20"
            raise RuntimeError
        assert spark.conf.get(CONFIG_KEY) == "10"
    assert spark.conf.get(CONFIG_KEY, None) is None
