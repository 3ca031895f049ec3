"""Session helpers: concurrent actions."""

import os

import pytest

from marquee.session import run_together


def test_run_together_returns_results_in_order(spark):
    first = spark.range(100)
    second = spark.range(5)
    assert run_together(first.count, second.count) == [100, 5]


def test_run_together_finishes_every_action_before_raising(spark, scratch):
    def failing():
        raise ValueError("refused")

    out = f"{scratch}/written"
    with pytest.raises(ValueError, match="refused"):
        run_together(failing, lambda: spark.range(10).write.parquet(out))
    assert os.path.exists(f"{out}/_SUCCESS")
    assert spark.read.parquet(out).count() == 10
