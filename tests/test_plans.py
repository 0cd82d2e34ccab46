"""Physical-plan checks: no Python in table-sized paths, no single-task stages, pruned scans."""

from __future__ import annotations

import os

import pytest

from loadstar.plans import derive as dv
from loadstar.plans import merge as mg
from loadstar.plans import orders as od
from loadstar.plans import relations as rl
from loadstar.plans import reports as rp
from loadstar.plans import scorecard as sc
from loadstar.plans import staging as st

# Jobs whose every stage runs over partitioned data (no global sort, no
# unpartitioned window, no Python evaluation; a global aggregate combines
# per-task partial results).
PARALLEL_JOBS = [
    od.order_lines_typed, od.numeric_parse_failures, od.partition_listing, od.late_order_lines,
    od.category_daily_sales, od.approx_daily_buyers, od.approx_price_quantiles, dv.discount_flag_counts,
    st.csv_staging_scan, st.header_check, st.header_schema, st.file_manifest, st.leaf_partition_dirs,
    mg.merge_classify, mg.merge_new_rows, mg.dimension_key_check, mg.max_surrogate_key,
    sc.scorecard_long, sc.scorecard_reports, sc.report_entries, sc.workbook_scan, sc.group_lookup,
    sc.series_uniqueness_check, sc.score_forecast, rp.selector_pairs, rp.selector_tree,
    rl.children_by_parent, rl.constraint_check, rl.invert_adjacency, rl.graph_roots, rl.name_hierarchy,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", PARALLEL_JOBS, ids=[j.__name__ for j in PARALLEL_JOBS])
def test_no_python_and_no_single_partition(spark, base, job):
    text = plan_text(job(spark, base))
    assert "EvalPython" not in text and "PythonUDF" not in text
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only a global aggregate may gather into one task, and only its
            # partial results (one row per task).
            assert "partial_" in lines[i + 1], line


def test_row_function_runs_arrow_batched(spark, base):
    text = plan_text(od.row_function(spark, base))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_order_scans_read_only_needed_columns(spark, base):
    text = plan_text(od.category_daily_sales(spark, base))
    order_scan = [line for line in text.splitlines() if "order_lines" in line and "ReadSchema" in line]
    assert order_scan and all("pay_date" not in line and "event_id" not in line for line in order_scan)


def test_staged_scan_pushes_path_prefix(spark, base):
    text = plan_text(st.csv_staging_scan(spark, base))
    assert "StringStartsWith(path,stg.db/d_user_activi" in text  # the plan text truncates long values
