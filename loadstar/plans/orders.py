"""Jobs over the stored order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstar.operators import baskets as bk
from loadstar.operators import demand as dm
from loadstar.operators import derive as dv
from loadstar.operators import orders as od
from loadstar.plans.sqltext import number, p_date
from loadstar.sources.sql import run_sql
from loadstar.sources.warehouse import read_table


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return od.name_fields(read_table(spark, base_dir, "order_lines"))


def order_lines_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order table with its six amount fields read as numbers."""
    return od.typed_orders(_orders(spark, base_dir))


ORDER_LINES_TYPED_SQL = "SELECT " + ", ".join(
    number(c) + f" AS {c}" if c in od.AMOUNT_FIELDS else c for c in od.ORDER_FIELDS) + " FROM order_lines"


def numeric_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts in numeric fields that do not read as numbers, with their counts."""
    return od.numeric_parse_failures(_orders(spark, base_dir))


NUMERIC_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, COUNT(*) AS rows FROM order_lines "
    f"WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '^\\s*$') AND {number(c)} IS NULL GROUP BY {c}"
    for c in od.AMOUNT_FIELDS)


def partition_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partitions of the order table with row and distinct-order counts."""
    return od.partition_listing(_orders(spark, base_dir))


PARTITION_LISTING_SQL = f"""
SELECT {p_date()} AS p_date, COUNT(*) AS rows, COUNT(DISTINCT order_id) AS orders
FROM order_lines GROUP BY 1
"""


def late_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: lines paid before the partition day, and unreadable pay dates."""
    return od.late_order_lines(_orders(spark, base_dir))


LATE_ORDER_LINES_SQL = f"""
WITH t AS (
  SELECT {p_date()} AS p_date,
         TRY_STRPTIME(replace(substr(pay_date, 1, 10), '/', '-'), '%Y-%m-%d')::DATE AS pay_day,
         TRY_STRPTIME({p_date()}, '%Y-%m-%d')::DATE AS day
  FROM order_lines)
SELECT p_date, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE pay_day < day) AS late,
       COUNT(*) FILTER (WHERE pay_day IS NULL) AS unknown
FROM t GROUP BY p_date
"""


def category_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily lines, quantity and gross amount per product category."""
    return od.category_daily_sales(_orders(spark, base_dir), read_table(spark, base_dir, "product_dim"))


CATEGORY_DAILY_SALES_SQL = f"""
WITH dim AS (SELECT barcode, arg_max(category, dw_id) AS category FROM product_dim GROUP BY barcode),
o AS (SELECT {p_date()} AS p_date, barcode, {number('quantity')} AS q, {number('price')} AS p FROM order_lines)
SELECT o.p_date, dim.category, COUNT(*) AS lines,
       COALESCE(SUM(o.q), 0) AS quantity,
       COALESCE(SUM(o.q * o.p), 0) AS gross
FROM o LEFT JOIN dim ON o.barcode = dim.barcode
GROUP BY 1, 2
"""


def top_barcodes_by_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty barcodes with the largest total quantity."""
    return od.top_barcodes_by_quantity(_orders(spark, base_dir), 20)


TOP_BARCODES_BY_QUANTITY_SQL = f"""
WITH t AS (SELECT barcode, COALESCE(SUM({number('quantity')}), 0.0) AS quantity
           FROM order_lines WHERE barcode IS NOT NULL GROUP BY barcode)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, barcode ASC) AS INTEGER) AS rank, barcode, quantity
FROM t ORDER BY quantity DESC, barcode ASC LIMIT 20
"""


def approx_daily_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buyers per partition day."""
    return od.approx_daily_buyers(_orders(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per warehouse."""
    return od.approx_price_quantiles(_orders(spark, base_dir))


def preview_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten rows of the order table, as stored (the limit is the feature)."""
    return _orders(spark, base_dir).limit(10)


def net_amount(quantity, price, copon, system) -> float | None:
    """Line amount after discounts: quantity × price − coupon − system discount."""
    if quantity is None or price is None:
        return None
    return quantity * price - (copon or 0.0) - (system or 0.0)


def row_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed order table with a Python-defined ``net_amount`` column."""
    typed = od.typed_orders(_orders(spark, base_dir))
    return dv.with_row_function(
        typed, "net_amount", net_amount,
        ["quantity", "price", "copon_discount_amount", "system_discount_amount"])


DAILY_CATEGORY_ACTIVITY_SQL = """
SELECT o.prt_path, d.category, COUNT(*) AS lines, COUNT(DISTINCT o.user_id) AS buyers,
       COUNT(DISTINCT a.user_id) AS active_buyers
FROM order_lines o
LEFT JOIN (SELECT barcode, max_by(category, dw_id) AS category FROM product_dim GROUP BY barcode) d
  ON o.barcode = d.barcode
LEFT JOIN (SELECT DISTINCT user_id, p_date FROM user_activity) a
  ON a.user_id = o.user_id AND a.p_date = substr(o.prt_path, 8)
GROUP BY o.prt_path, d.category
"""


def sql_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Caller-supplied SQL over the warehouse tables (here: daily category activity)."""
    tables = {n: read_table(spark, base_dir, n) for n in ("order_lines", "user_activity", "product_dim")}
    return run_sql(spark, DAILY_CATEGORY_ACTIVITY_SQL, tables)


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products found in one order, with how much more often than by chance."""
    return bk.bought_together(read_table(spark, base_dir, "order_lines"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, barcode FROM order_lines WHERE order_id <> '' AND barcode <> ''),
c AS (SELECT barcode, COUNT(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.barcode AS barcode_a, y.barcode AS barcode_b, COUNT(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.barcode < y.barcode GROUP BY 1, 2)
SELECT p.barcode_a, p.barcode_b, p.orders, ca.orders AS orders_a, cb.orders AS orders_b,
       p.orders * (SELECT COUNT(DISTINCT order_id) FROM b) / (ca.orders::DOUBLE * cb.orders) AS lift
FROM p JOIN c ca ON ca.barcode = p.barcode_a JOIN c cb ON cb.barcode = p.barcode_b
"""


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity per warehouse and day of the latest week, forecast from the days before it, with what was sold."""
    return dm.forecast_week(dm.daily_quantities(_orders(spark, base_dir)))
