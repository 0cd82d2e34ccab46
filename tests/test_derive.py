"""Declarative derive: described fields, ordered expressions, three-valued flags, JSON round trip."""

from __future__ import annotations

import pytest

from loadstar.operators import derive as dv
from loadstar.operators.orders import ORDER_FIELDS
from loadstar.plans.derive import publish_features, read_features, write_features


def order_row(prt, copon, system, barcode="b1", qty="1", price="2.5"):
    row = dict.fromkeys(ORDER_FIELDS, None)
    row.update(prt_path=prt, barcode=barcode, quantity=qty, price=price,
               copon_discount_amount=copon, system_discount_amount=system)
    return tuple(row[c] for c in ORDER_FIELDS)


def orders(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ORDER_FIELDS))


def test_discount_flags_golden(spark):
    # Made-up order lines for the test, with unreadable amounts.
    df = orders(spark, [order_row("p_date=2016-09-01", "0", "0.0"), order_row("p_date=2016-09-01", "5", "0"),
                        order_row("p_date=2016-09-01", "5", "1.5"), order_row("p_date=2016-09-02", "", "1.5"),
                        order_row("p_date=2016-09-02", "N/A", "0.00", qty=" 2 ", price="¥59.90")])
    got = [tuple(r) for r in dv.discount_features(df).collect()]
    assert got == [
        ("p_date=2016-09-01", "b1", 1.0, 2.5, True, True, True),
        ("p_date=2016-09-01", "b1", 1.0, 2.5, False, True, True),
        ("p_date=2016-09-01", "b1", 1.0, 2.5, False, False, False),
        ("p_date=2016-09-02", "b1", 1.0, 2.5, None, False, None),
        ("p_date=2016-09-02", "b1", 2.0, None, None, True, True)]
    counts = {r["prt_path"]: tuple(r)[1:] for r in dv.discount_flag_counts(dv.discount_features(df)).collect()}
    assert counts == {"p_date=2016-09-01": (3, 1, 2, 2, 0), "p_date=2016-09-02": (2, 0, 1, 1, 1)}


def test_dropped_fields_and_overwrites(spark):
    df = spark.createDataFrame([("a", "1", "2")], "c0 string, c1 string, c2 string")
    out = dv.derive(df, [dv.Field("name"), dv.Field("x", number=True, keep=False), dv.Field("y", number=True)], [("z", "x + y"), ("y", "y * 10"), ("w", "y + 1")])
    assert out.columns == ["name", "z", "y", "w"]
    assert tuple(out.first()) == ("a", 3.0, 20.0, 21.0)


def test_every_field_must_be_described(spark):
    df = spark.createDataFrame([("a", "1")], "c0 string, c1 string")
    with pytest.raises(ValueError):
        dv.derive(df, [dv.Field("a")], [])


def test_json_round_trip_keeps_nulls_and_partitions(spark, tmp_path):
    df = orders(spark, [order_row("p_date=2016-09-01", "0", ""), order_row("p_date=2016-09-02", "1", "0"),
                        order_row("p_date=2016-09-02", "1", "0")])
    feats = dv.discount_features(df)
    path = str(tmp_path / "features")
    write_features(feats, path)
    assert sorted((tmp_path / "features").glob("p_date=*")) != []
    back = read_features(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, feats.collect()), key=repr)
    again = orders(spark, [order_row("p_date=2016-09-02", "7", "7")])
    write_features(dv.discount_features(again), path)
    got = sorted((r["prt_path"], r["is_discount"]) for r in read_features(spark, path).collect())
    assert got == [("p_date=2016-09-01", True), ("p_date=2016-09-02", False)]
    text = next((tmp_path / "features" / "p_date=2016-09-01").glob("*.json")).read_text()
    assert '"is_system_discount":null' in text


def test_row_function_matches_python(spark):
    from loadstar.plans.orders import net_amount
    df = spark.createDataFrame([(2.0, 3.0, 1.0, None), (None, 1.0, 0.0, 0.0), (1.5, 2.0, None, 0.5)],
                               "q double, p double, c double, s double")
    out = dv.with_row_function(df, "net", net_amount, ["q", "p", "c", "s"])
    got = [r["net"] for r in out.collect()]
    assert got[0] == 5.0 and got[1] is None and got[2] == 2.5


def test_strict_derive_names_unreadable_numbers_and_writes_nothing(spark, tmp_path):
    # Made-up order lines for the test; empty amounts are fine, unreadable ones are not.
    fine = orders(spark, [order_row("p_date=2016-09-01", "", " 1.5 "), order_row("p_date=2016-09-01", None, "0")])
    assert dv.discount_features(fine, strict=True).count() == 2
    bad = fine.union(orders(spark, [order_row("p_date=2016-09-01", "N/A", "0")]))
    with pytest.raises(ValueError, match="copon_discount_amount='N/A'"):
        publish_features(spark, bad, "loadstar_strict.features", str(tmp_path / "features"), strict=True)
    assert not (tmp_path / "features").exists()
