"""Every job runs on the small tables with nulls, repeated rows and repeated keys, and
order-dependent jobs agree with plain single-task versions there."""

from __future__ import annotations

import pytest

from eventide.plans import (
    cars, sequences, traffic, words,
)
from tests.conftest import assert_matches_sql, odd_dir


ORDERED = [
    (traffic, "dynamic_pattern_matches"), (traffic, "buffered_pair_matches"), (traffic, "event_time_watermarks"),
    (traffic, "late_behavior_split"), (traffic, "user_sessions"), (traffic, "trailing_user_activity"),
    (traffic, "hourly_buy_counts"), (traffic, "window_refirings"), (sequences, "sequence_step_audit"),
    (sequences, "running_payload_length"), (sequences, "running_record_numbers"), (cars, "pairwise_speed_average"),
]


@pytest.mark.parametrize("module,job", ORDERED, ids=[j for _, j in ORDERED])
def test_ordered_jobs_match_sql_on_odd_rows(spark, module, job):
    assert_matches_sql(getattr(module, job)(spark, odd_dir()), odd_dir(), getattr(module, job.upper() + "_SQL"))


SMALL_BLOCKS = [
    (traffic, "dynamic_pattern_matches"), (traffic, "buffered_pair_matches"), (traffic, "event_time_watermarks"),
    (traffic, "late_behavior_split"), (sequences, "sequence_step_audit"), (sequences, "running_payload_length"),
    (sequences, "running_record_numbers"),
]


@pytest.mark.parametrize("module,job", SMALL_BLOCKS, ids=[j for _, j in SMALL_BLOCKS])
def test_ordered_jobs_with_tiny_blocks(spark, monkeypatch, module, job):
    """Arrival blocks of 50 positions split every key, the hot ones into many blocks."""
    from eventide.operators import scan
    from tests.conftest import sf_dir

    monkeypatch.setattr(scan, "DEFAULT_BLOCK_ROWS", 50)
    base = sf_dir("0.01")
    assert_matches_sql(getattr(module, job)(spark, base), base, getattr(module, job.upper() + "_SQL"))


def test_sketch_estimates_within_two_percent(spark):
    from pyspark.sql import functions as F

    from eventide.operators.windows import floor_time
    from eventide.plans.inputs import load
    from tests.conftest import sf_dir

    base = sf_dir("0.1")
    ub = load(spark, base, "user_behavior").where("user_id IS NOT NULL")
    for job, size in ((traffic.approx_hourly_unique_visitors, 3600), (traffic.daily_unique_visitors, 86400)):
        est = job(spark, base)
        col = est.columns[0]
        exact = ub.groupBy(floor_time("ts", size * 1_000_000).alias(col)).agg(F.count_distinct("user_id").alias("e"))
        worst = est.join(exact, col).select(F.max(F.abs(F.col("uv_estimate") - F.col("e")) / F.col("e"))).first()[0]
        assert worst <= 0.02


def test_late_rows_side_output(spark, tmp_path):
    from tests.conftest import sf_dir

    path = str(tmp_path / "late")
    main = traffic.late_behavior_split(spark, sf_dir("0.01"), late_output_path=path)
    late = spark.read.parquet(path)
    assert late.count() == main.where("route = 'late'").count() > 0
