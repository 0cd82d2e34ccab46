"""The nightly refresh, dimension versions, restated reports, baskets, visitors and forecasts on small rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import uuid

import pytest

from loadstar.operators import baskets as bk
from loadstar.operators import demand as dm
from loadstar.operators import visitors as vs
from loadstar.operators.history import category_changes
from loadstar.operators.orders import ORDER_FIELDS
from loadstar.plans import refresh as rf
from loadstar.plans import scorecard as sc
from loadstar.sinks.tables import VersionedTable
from loadstar.sources import staging as st
from loadstar.sources.warehouse import read_table

from conftest import existing_scale
from test_staging import lines_df


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def order_rows(spark, rows):
    """Order lines from dictionaries; all other fields are null."""
    schema = ", ".join(f"{c} string" for c in ORDER_FIELDS)
    return spark.createDataFrame([tuple(r.get(c) for c in ORDER_FIELDS) for r in rows], schema)


def test_refresh_twice_changes_no_table(spark, data_dir, tmp_path):
    base = existing_scale(data_dir, "sf0.001")
    database, root = f"loadstar_{uuid.uuid4().hex[:8]}", str(tmp_path)
    rf.publish_stored(spark, base, database, root)
    args = (spark, database, root, read_table(spark, base, "staged_lines"), read_table(spark, base, "order_lines"),
            sc.scorecard_reports(spark, base))
    first = {r["target"]: r for r in rf.refresh(*args).collect()}
    targets = [t for t in first if first[t]["status"] == "published"]
    assert sorted(first.keys() - set(targets)) == ["d_show_schedule"]
    assert not spark.catalog.tableExists(f"{database}.d_show_schedule")
    before = {t: tuples(spark.table(f"{database}.{t}")) for t in targets}
    second = {r["target"]: r for r in rf.refresh(*args).collect()}
    assert all(second[t]["rows_before"] == second[t]["rows_after"] == first[t]["rows_after"] for t in first)
    assert {t: tuples(spark.table(f"{database}.{t}")) for t in targets} == before


def test_a_rejected_load_leaves_its_table_and_the_others_alone(spark, tmp_path):
    database = f"loadstar_{uuid.uuid4().hex[:8]}"
    good = {"stg.db/a/1.csv": ["x,y", "1,2"], "stg.db/b/1.csv": ["x,y", "3,4"]}
    bad = good | {"stg.db/a/2.csv": ["y,x", "5,6"], "stg.db/b/1.csv": ["x,y", "7,8", "9,9"]}

    def outcomes(files):
        lines = lines_df(spark, files)
        return tuples(rf.run_loads(spark, database, {
            t: lambda name, t=t: rf.staging.load_partitions(spark, lines, t, name, f"{tmp_path}/{t}")
            for t in ("a", "missing", "b")}))

    assert outcomes(good) == [("a", "published", 0, 1), ("b", "published", 0, 1), ("missing", "rejected", 0, 0)]
    assert outcomes(bad) == [("a", "rejected", 1, 1), ("b", "published", 1, 2), ("missing", "rejected", 0, 0)]
    assert tuples(spark.table(f"{database}.a")) == [("", "1", "2")]


def test_only_own_superseded_versions_are_deleted(spark, tmp_path):
    name = f"loadstar_{uuid.uuid4().hex[:8]}.dim"
    foreign = tmp_path / "dim" / "version=0"
    foreign.mkdir(parents=True)
    table = VersionedTable(spark, name, str(tmp_path / "dim"))
    for n in (3, 1, 2):
        table.publish(spark.range(n))
    assert tuples(table.expire()) == [(1, 3, False), (2, 1, False), (3, 2, True)]
    assert tuples(spark.table(name)) == [(0,), (1,)]
    assert len(os.listdir(tmp_path / "dim")) == 2 and foreign.exists()
    assert tuples(table.expire()) == [(3, 2, True)]
    with pytest.raises(ValueError):
        table.publish(spark.range(1), version=3)


def test_category_changes(spark):
    rows = [(1, 1, "a", "x"), (2, 1, "a", "y"), (4, 1, "a", "x"),        # changes and changes back; not in version 3
            (1, 2, None, None), (2, 2, "", None), (3, 2, "", "n"),        # null and empty are one key
            (1, 3, "b", "old"), (1, 4, "b", "z"), (2, 4, "b", "z"), (2, 3, "b", "old"), (1, 5, "A", "x")]
    df = spark.createDataFrame(rows, "version int, dw_id long, barcode string, category string")
    assert tuples(category_changes(df)) == [("", 3, 1), ("A", 1, 0), ("a", 3, 2), ("b", 2, 0)]


def test_doubtful_rows(spark):
    files = {"stg.db/t/a.csv": ["k,v,w\r", '1,"x,y",\r', "2,x", "", "3,,,", '"q""r",,'],
             "stg.db/keyed/a.csv": ["k,v", "1,x", " 1,x", ",x", '"",y', "2,x"],
             "stg.db/keyed/b.csv": ["k,v", "1,x", "2"]}
    got = {(r["path"][7:], r["line_no"], r["reason"]) for r in
           st.doubtful_rows(lines_df(spark, files), ("keyed",)).collect()}
    assert got == {("t/a.csv", 2, "field_count"), ("t/a.csv", 4, "field_count"), ("keyed/b.csv", 2, "field_count"),
                   ("keyed/a.csv", 3, "missing_key"), ("keyed/a.csv", 4, "missing_key"),
                   ("keyed/a.csv", 1, "repeated_key"), ("keyed/b.csv", 1, "repeated_key"),
                   ("keyed/a.csv", 5, "repeated_key"), ("keyed/b.csv", 2, "repeated_key")}


def test_large_orders_and_hot_barcodes_count_in_full(spark):
    big = [f"b{i:02}" for i in range(40)]
    orders = [("big", b) for b in big] + [(f"o{i}", b) for i in range(30) for b in ("b00", f"b{i % 7 + 1:02}")]
    df = order_rows(spark, [{"order_id": o, "barcode": b} for o, b in
                            orders + orders[:5] + [("", "b00"), (None, "b01"), ("o1", ""), ("o2", None)]])
    held = {}
    for o, b in orders:
        held.setdefault(o, set()).add(b)
    alone = {b: sum(b in s for s in held.values()) for b in big}
    pairs = {}
    for s in held.values():
        for p in itertools.combinations(sorted(s), 2):
            pairs[p] = pairs.get(p, 0) + 1
    expected = sorted((a, b, n, alone[a], alone[b], round(n * len(held) / (alone[a] * alone[b]), 9))
                      for (a, b), n in pairs.items())
    for block_size in (3, 1000):
        got = sorted((*tuple(r)[:5], round(r["lift"], 9)) for r in bk.bought_together(df, block_size).collect())
        assert got == expected


def test_retention_and_conversion(spark):
    activity = spark.createDataFrame(
        [("u1", "2016-12-28"), ("u1", "2016/12/28"), ("u1", "2017-01-04"), ("u2", "2016-12-28"), ("u2", "2017-01-05"),
         (None, "2016-12-30"), ("u3", "2016-12-32"), ("u3", "2016-12/28"), ("u3", None)], "user_id string, p_date string")
    day = dt.date
    assert tuples(vs.retention(activity)) == [
        (day(2016, 12, 28), 2, 1), (day(2016, 12, 30), 0, 0), (day(2017, 1, 4), 1, 0), (day(2017, 1, 5), 1, 0)]
    orders = order_rows(spark, [{"user_id": "u1", "pay_date": "2016/12/28 10:00:00"},
                                {"user_id": "u1", "pay_date": "2016-12-28 11:00:00"}, {"user_id": "u2", "pay_date": None},
                                {"user_id": None, "pay_date": "2016-12-30"}, {"user_id": "u9", "pay_date": "2017-01-05"}])
    assert tuples(vs.conversion(activity, orders)) == [
        (day(2016, 12, 28), 2, 1, 0.5), (day(2016, 12, 30), 0, 0, None), (day(2017, 1, 4), 1, 0, 0.0),
        (day(2017, 1, 5), 1, 0, 0.0)]


def test_forecast_reads_nothing_from_the_test_week(spark):
    first = dt.date(2016, 10, 1)
    days = [first + dt.timedelta(i) for i in range(70)]

    def lines(test_quantity):
        rows = [{"prt_path": f"p_date={d}", "warehouse_id": "w", "quantity":
                 test_quantity if i >= 63 else " 500 " if i == 58 else str(10 + d.weekday())} for i, d in enumerate(days)]
        rows += [{"prt_path": f"p_date={days[0]}", "warehouse_id": "gone", "quantity": "n/a"},
                 {"prt_path": f"p_date={days[-1]}", "warehouse_id": "new", "quantity": "1"},
                 {"prt_path": "p_date=soon", "warehouse_id": "w", "quantity": "9"}]
        return dm.forecast_week(dm.daily_quantities(order_rows(spark, rows)))

    quiet, busy = tuples(lines("1")), tuples(lines("1000"))
    assert [r[:3] for r in quiet] == [r[:3] for r in busy]
    assert quiet == [("gone", d, 0.0, 0.0) for d in days[-7:]] + [("w", d, 10.0 + d.weekday(), 1.0) for d in days[-7:]]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_against_repeating_last_week(spark, data_dir, scale):
    daily = dm.daily_quantities(read_table(spark, existing_scale(data_dir, scale), "order_lines"))
    sold = {(r["warehouse_id"], r["day"]): r["quantity"] for r in daily.collect()}
    rows = dm.forecast_week(daily).collect()
    error = sum(abs(r["forecast"] - r["actual"]) for r in rows)
    repeated = sum(abs(sold.get((r["warehouse_id"], r["day"] - dt.timedelta(7)), 0) - r["actual"]) for r in rows)
    assert error <= 1.25 * repeated
