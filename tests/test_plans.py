"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from rivulet.plans import access_log, log_reports, traffic


def formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", ["top_minutes_per_domain", "top_client_ips_per_domain"])
def test_rankings_use_group_limit(spark, small_dir, name):
    assert "WindowGroupLimit" in formatted(getattr(log_reports, name)(spark, small_dir))


def test_dense_grid_has_no_cartesian_product(spark, small_dir):
    text = formatted(log_reports.domain_hour_grid(spark, small_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = formatted(access_log.clean_access_log(spark, small_dir))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "timestampType" not in read_schema and "key:" not in read_schema


def test_first_rows_is_a_top_k_not_a_full_sort(spark, small_dir):
    text = formatted(access_log.first_log_rows(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_valid_rows_decode_once(spark, small_dir):
    text = formatted(access_log.clean_access_log(spark, small_dir))
    assert text.count("tryValidateUTF8String") == 1
