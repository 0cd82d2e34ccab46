"""Scorecards from orders, restated sales, next week's buyers, reruns, schedules and visits on small rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest

from loadstar.operators import buyers as by
from loadstar.operators import graph as gr
from loadstar.operators import merge as mg
from loadstar.operators import sales as sl
from loadstar.plans.merge import SHOW_COLUMNS, SHOW_TABLE, load_by_own_header
from loadstar.plans.sales import next_week_buyers
from loadstar.sources import staging as st
from loadstar.streaming import visits as vi

from test_staging import lines_df
from test_warehouse_jobs import order_rows, tuples


def test_scorecard_differences_are_null_without_an_earlier_month(spark):
    day = dt.datetime
    orders = spark.createDataFrame(
        [(1, 10.004, day(2015, 12, 31)), (1, None, day(2016, 1, 1)), (2, 5.0, day(2016, 1, 31)),
         (2, 7.0, day(2016, 3, 1)), (9, 1.0, day(2016, 3, 1)), (1, 1.0, None)],
        "o_custkey long, o_totalprice double, o_orderdate timestamp_ntz")
    customers = spark.createDataFrame([(1, 0, "Total"), (2, 0, "cars"), (3, 7, "cars")],
                                      "c_custkey long, c_nationkey int, c_mktsegment string")
    nations = spark.createDataFrame([(0, "N", 0)], "n_nationkey int, n_name string, n_regionkey int")
    regions = spark.createDataFrame([(0, "R")], "r_regionkey int, r_name string")
    rows = {(r["date"], r["channel"], r["kpi"]): tuple(None if v is None else float(v) for v in r[5:])
            for r in sl.monthly_scorecard(orders, customers, nations, regions).collect()}
    assert {k: v for k, v in rows.items() if k[2] == "Total"} == {
        ("2015-12", "Total", "Total"): (10.0, None, None),
        ("2016-01", "Total", "Total"): (5.0, -5.0, -5.0),
        ("2016-01", "cars", "Total"): (5.0, None, None),
        ("2016-03", "Total", "Total"): (7.0, None, -3.0),
        ("2016-03", "cars", "Total"): (7.0, None, None)}
    assert rows["2016-01", "Total", "orders"] == rows["2016-01", "Total", "customers"] == (2.0, 1.0, 1.0)


def dimension_versions(spark, rows):
    return spark.createDataFrame(rows, "version int, dw_id long, barcode string, category string, updated_at string")


def test_sales_move_to_the_category_of_their_time(spark):
    versions = dimension_versions(spark, [
        (1, 1, "a", "old", "2016-02-01 00:00:00"), (2, 1, "a", "new", "2016-03-01 12:00:00"),
        (3, 1, "a", "newest", "some day"), (1, 2, "b", "only", None)])
    orders = order_rows(spark, [
        {"barcode": b, "quantity": q, "price": "1.5", "pay_date": t} for b, q, t in [
            ("a", "1", "2016/01/05 00:00:00"), ("a", "2", "2016-03-01 11:59:59"), ("a", " 4 ", "2016-03-01 12:00:00"),
            ("b", "8", "2016-03-02 00:00:00"), (None, "16", "2016-03-02 00:00:00"), ("a", "x", "2016-03-02 00:00:00"),
            ("a", "1", "2016-03-02")]])
    assert tuples(sl.restated_sales(orders, versions)) == sorted([
        ("2016-01", "old", 1.5, 0.0), ("2016-01", "newest", 0.0, 1.5), ("2016-03", "old", 3.0, 0.0),
        ("2016-03", "new", 6.0, 0.0), ("2016-03", "newest", 0.0, 9.0), ("2016-03", "only", 0.0, 12.0),
        ("2016-03", None, 36.0, 24.0)], key=repr)
    with pytest.raises(ValueError, match="quantity='x'"):
        sl.restated_sales(orders, versions, strict=True)


def test_buyers_are_predicted_from_earlier_weeks_only(spark, scale_dir):
    rows = next_week_buyers(spark, scale_dir).collect()
    share = sum(r["ordered"] for r in rows) / len(rows)
    error = sum((r["probability"] - r["ordered"]) ** 2 for r in rows) / len(rows)
    assert len({r["user_id"] for r in rows}) == len(rows)
    assert error <= 0.9 * share * (1 - share)


def test_test_week_orders_do_not_change_the_predictions(spark):
    rng = random.Random(5)
    first = dt.date(2016, 6, 1)
    past = [(f"u{u}", first + dt.timedelta(d)) for u in range(20) for d in range(53) if rng.random() < u / 20]
    week = [("u0", first + dt.timedelta(59)), ("new", first + dt.timedelta(58))]
    other = [(f"u{u}", first + dt.timedelta(53 + u % 7)) for u in range(19)] + [(None, first + dt.timedelta(59))]

    def predicted(days):
        rows = by.next_week_buyers(spark.createDataFrame(days, "user_id string, day date")).collect()
        return {r["user_id"]: r["probability"] for r in rows}

    assert predicted(past + week) == predicted(past + other)
    assert "new" not in predicted(past + week)


def test_no_past_gives_even_odds_and_no_orders_give_no_rows(spark):
    days = [("a", dt.date(2016, 6, 1)), ("b", dt.date(2016, 6, 8))]
    assert tuples(by.next_week_buyers(spark.createDataFrame(days, "user_id string, day date"))) == [("a", 0.5, False)]
    assert tuples(by.next_week_buyers(spark.createDataFrame([], "user_id string, day date"))) == []


def brute_force_plan(failed, links):
    again = set(failed)
    while more := {c for p, c in links if p in again} - again:
        again |= more
    parents = {j: {p for p, c in links if c == j and p in again} for j in again}
    wave = {}
    while ready := [j for j in again if j not in wave and parents[j] <= wave.keys()]:
        for j in ready:
            wave[j] = 1 + max((wave[p] for p in parents[j]), default=-1)
    return {(j, j in failed, wave.get(j)) for j in again}


@pytest.mark.parametrize("seed,forward", [(1, True), (2, False)])
def test_reruns_equal_a_brute_force_plan(spark, seed, forward):
    rng = random.Random(seed)
    links = {(f"j{a}", f"j{b}") for a, b in ((rng.randrange(16), rng.randrange(16)) for _ in range(22))
             if a < b or not forward}
    links |= {(f"c{i}", f"c{i + 1}") for i in range(10)} | {("c2", "c9"), ("j1", "c5")}
    failed = {"c1", "j0", "j1", "alone"}
    lines = [f"link,{p},{c}" for p, c in links] * 2 + [f"node,{j},failure,idle" for j in failed]
    lines += ["node,c1,success,idle", "node,j9,success,failure", "", "other,c0,failure"]
    plan = gr.rerun_plan(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert {tuple(r) for r in plan.collect()} == brute_force_plan(failed, links)


def test_no_failures_need_no_rerun(spark):
    assert tuples(gr.rerun_plan(spark.createDataFrame([("link,a,b",), ("node,a,success,x",)], "line string"))) == []


SCHEDULES = {
    f"stg.db/{SHOW_TABLE}/1.csv": ["title,show_id,start_at,room", '"A, B",s2,2016-01-02,x\r', "", "C,s1"],
    f"stg.db/{SHOW_TABLE}/2.csv": ["show_id,start_time,host,title\r", "s2,2016-01-03,h,A", ",,,"],
}


def test_fields_follow_their_own_header(spark):
    rows = st.read_by_own_header(lines_df(spark, SCHEDULES), SHOW_TABLE, SHOW_COLUMNS).drop("path", "line_no")
    assert tuples(rows) == sorted([("s2", "2016-01-02", None, "A, B"), ("s1", None, None, "C"),
                                   ("s2", "2016-01-03", "h", "A"), (None, None, None, None)], key=repr)


def test_repeated_keys_fail_or_stay_or_give_way_to_the_latest(spark, tmp_path):
    lines = lines_df(spark, SCHEDULES)

    def load(repeats, latest_by=None):
        name = f"loadstar_{uuid.uuid4().hex[:8]}.shows"
        load_by_own_header(spark, lines, SHOW_TABLE, SHOW_COLUMNS, "show_id", name, f"{tmp_path}/{repeats}", repeats,
                           latest_by)
        return [tuple(r) for r in spark.table(name).select("dw_id", "show_id", "start_time").orderBy("dw_id").collect()]

    assert load("all") == [(1, None, None), (2, "s1", None), (3, "s2", "2016-01-02"), (4, "s2", "2016-01-03")]
    assert load("latest", "start_time") == [(1, None, None), (2, "s1", None), (3, "s2", "2016-01-03")]
    with pytest.raises(ValueError, match="repeated keys: .'s2'"):
        load("fail")
    assert not (tmp_path / "fail").exists()
    with pytest.raises(ValueError, match="latest with a column"):
        mg.settle_repeats(lines, ["path"], "latest")


def test_late_events_join_visits_and_restarts_count_nothing_twice(spark, tmp_path):
    source, store, checkpoint = (f"{tmp_path}/{n}" for n in ("events", "pieces", "checkpoint"))

    def arrive(*events):
        rows = [(u, t and dt.datetime.fromisoformat(f"2016-01-{t}")) for u, t in events]
        spark.createDataFrame(rows, vi.EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        vi.collect_visits(spark, source, store, checkpoint)
        return tuples(vi.stored_visits(spark, store))

    first, second = dt.date(2016, 1, 1), dt.date(2016, 1, 2)
    assert arrive((1, "01 23:50:00"), (1, "02 00:40:00.5"), (1, None), (None, "01 10:00:00")) == [
        (1, first, 1, 0.0), (1, second, 1, 0.0)]
    joined = [(1, first, 1, 3000.5)]
    assert arrive((1, "02 00:15:00"), (1, "01 23:50:00")) == joined
    vi.collect_visits(spark, source, store, checkpoint)
    assert tuples(vi.stored_visits(spark, store)) == joined
    assert arrive((1, "02 01:10:00.500001"), (2, "02 08:00:00")) == joined + [(1, second, 1, 0.0), (2, second, 1, 0.0)]
