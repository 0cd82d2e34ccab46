"""Every job that has an expected-result SQL statement returns exactly its rows."""

from __future__ import annotations

import pytest

from loadstar.plans import derive as dv
from loadstar.plans import merge as mg
from loadstar.plans import orders as od
from loadstar.plans import refresh as rf
from loadstar.plans import relations as rl
from loadstar.plans import reports as rp
from loadstar.plans import sales as sl
from loadstar.plans import scorecard as sc
from loadstar.plans import staging as st
from loadstar.plans import visitors as vs

from conftest import as_bag, duck

CASES = [
    (st.activity_daily_summary, st.ACTIVITY_DAILY_SUMMARY_SQL),
    (dv.discount_flag_counts, dv.DISCOUNT_FLAG_COUNTS_SQL),
    (sc.entity_group_conflicts, sc.ENTITY_GROUP_CONFLICTS_SQL),
    (od.order_lines_typed, od.ORDER_LINES_TYPED_SQL),
    (od.numeric_parse_failures, od.NUMERIC_PARSE_FAILURES_SQL),
    (od.partition_listing, od.PARTITION_LISTING_SQL),
    (mg.dimension_key_check, mg.DIMENSION_KEY_CHECK_SQL),
    (rl.children_by_parent, rl.CHILDREN_BY_PARENT_SQL),
    (rl.cascade_delete, rl.CASCADE_DELETE_SQL),
    (rl.constraint_check, rl.CONSTRAINT_CHECK_SQL),
    (rl.name_hierarchy, rl.NAME_HIERARCHY_SQL),
    (rl.pattern_filter, rl.PATTERN_FILTER_SQL),
    (rl.invert_adjacency, rl.INVERT_ADJACENCY_SQL),
    (rl.graph_roots, rl.GRAPH_ROOTS_SQL),
    (rl.job_descendants, rl.JOB_DESCENDANTS_SQL),
    (od.category_daily_sales, od.CATEGORY_DAILY_SALES_SQL),
    (od.top_barcodes_by_quantity, od.TOP_BARCODES_BY_QUANTITY_SQL),
    (od.late_order_lines, od.LATE_ORDER_LINES_SQL),
    (st.partition_load, st.PARTITION_LOAD_SQL),
    (mg.merge_load, mg.MERGE_LOAD_SQL),
    (dv.derive_table, dv.DERIVE_TABLE_SQL),
    (sc.scorecard_long, sc.SCORECARD_LONG_SQL),
    (st.header_check, st.HEADER_CHECK_SQL),
    (sc.unpivot_scorecard, sc.UNPIVOT_SCORECARD_SQL),
    (sc.group_lookup, sc.GROUP_LOOKUP_SQL),
    (sc.prior_period_delta, sc.PRIOR_PERIOD_DELTA_SQL),
    (sc.prior_year_end_delta, sc.PRIOR_YEAR_END_DELTA_SQL),
    (sc.calendar_lag, sc.CALENDAR_LAG_SQL),
    (sc.overall_report_rows, sc.OVERALL_REPORT_ROWS_SQL),
    (sc.report_entries, sc.REPORT_ENTRIES_SQL),
    (sc.series_uniqueness_check, sc.SERIES_UNIQUENESS_CHECK_SQL),
    (sc.split_label, sc.SPLIT_LABEL_SQL),
    (sc.month_label, sc.MONTH_LABEL_SQL),
    (st.csv_staging_scan, st.CSV_STAGING_SCAN_SQL),
    (st.header_schema, st.HEADER_SCHEMA_SQL),
    (st.file_manifest, st.FILE_MANIFEST_SQL),
    (st.leaf_partition_dirs, st.LEAF_PARTITION_DIRS_SQL),
    (sc.workbook_scan, sc.WORKBOOK_SCAN_SQL),
    (st.delimited_export, st.DELIMITED_EXPORT_SQL),
    (rl.page_with_count, rl.PAGE_WITH_COUNT_SQL),
    (od.sql_query, od.DAILY_CATEGORY_ACTIVITY_SQL),
    (rp.distinct_categories, rp.DISTINCT_CATEGORIES_SQL),
    (rp.distinct_reports, rp.DISTINCT_REPORTS_SQL),
    (rp.report_lookup, rp.REPORT_LOOKUP_SQL),
    (mg.max_surrogate_key, mg.MAX_SURROGATE_KEY_SQL),
    (mg.merge_classify, mg.MERGE_CLASSIFY_SQL),
    (mg.merge_new_rows, mg.MERGE_NEW_ROWS_SQL),
    (mg.surrogate_keys, mg.SURROGATE_KEYS_SQL),
    (mg.partition_offsets, mg.PARTITION_OFFSETS_SQL),
    (mg.dimension_history, mg.DIMENSION_HISTORY_SQL),
    (st.staged_row_quarantine, st.STAGED_ROW_QUARANTINE_SQL),
    (od.bought_together, od.BOUGHT_TOGETHER_SQL),
    (vs.activity_retention, vs.ACTIVITY_RETENTION_SQL),
    (vs.visit_conversion, vs.VISIT_CONVERSION_SQL),
    (sl.sales_scorecard, sl.SALES_SCORECARD_SQL),
    (sl.restated_category_sales, sl.RESTATED_CATEGORY_SALES_SQL),
    (mg.show_schedule_load, mg.SHOW_SCHEDULE_LOAD_SQL),
    (vs.activity_from_events, vs.ACTIVITY_FROM_EVENTS_SQL),
    (rf.warehouse_refresh, rf.WAREHOUSE_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale_dir, job, sql):
    con = duck(scale_dir)
    expected = con.execute(sql).fetchall()
    columns = [d[0].lower() for d in con.description]
    df = job(spark, scale_dir)
    assert [c.lower() for c in df.columns] == columns
    assert as_bag(df.collect()) == as_bag(expected)
