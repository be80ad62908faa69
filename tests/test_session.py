import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tillwise.operators.decomposition import StlConfig
from tillwise.session import SHUFFLE_PARTITIONS, fallback_settings, run_concurrently


def test_task_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['tillwise'] = None; print(pickle.load(sys.stdin.buffer).trend_span)"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(StlConfig()),
        capture_output=True,
    )
    assert result.stdout.strip() == b"23", result.stderr


def test_fallback_settings_preserve_explicit_config_and_reset_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configured_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    with fallback_settings(spark, {unset_key: 5, SHUFFLE_PARTITIONS: 999}):
        with fallback_settings(spark, {unset_key: 5}):
            pass
        assert (spark.conf.get(unset_key), spark.conf.get(SHUFFLE_PARTITIONS)) == (
            "5",
            configured_partitions,
        )
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_keys_results_by_item_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1]) == {
        3: 3,
        1: 1,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
