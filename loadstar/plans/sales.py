"""Monthly sales jobs, and who will buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstar.operators import buyers as by
from loadstar.operators import sales as sl
from loadstar.plans.sqltext import number
from loadstar.sources.warehouse import read_table


def sales_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly scorecard of the warehouse's own orders."""
    return sl.monthly_scorecard(*[read_table(spark, base_dir, t) for t in ("orders", "customer", "nation", "region")])


SALES_SCORECARD_SQL = """
WITH o AS (
  SELECT year(o_orderdate) * 12 + month(o_orderdate) - 1 AS m, o_custkey, r_name AS entity_group, n_name AS entity,
         c_mktsegment AS segment, COALESCE(round(o_totalprice, 2), 0)::DECIMAL(20, 2) AS price
  FROM orders JOIN customer ON c_custkey = o_custkey JOIN nation ON n_nationkey = c_nationkey
  LEFT JOIN region ON r_regionkey = n_regionkey
  WHERE o_orderdate IS NOT NULL),
c AS (SELECT *, 'Total' AS channel FROM o UNION ALL SELECT *, segment FROM o WHERE segment <> 'Total'),
w AS (SELECT m, entity_group, entity, channel, SUM(price) AS total, COUNT(*) AS orders,
             COUNT(DISTINCT o_custkey) AS customers
      FROM c GROUP BY m, entity_group, entity, channel),
k AS (SELECT m, entity_group, entity, channel, 'Total' AS kpi, total::DECIMAL(20, 2) AS score FROM w
      UNION ALL SELECT m, entity_group, entity, channel, 'orders', orders FROM w
      UNION ALL SELECT m, entity_group, entity, channel, 'customers', customers FROM w)
SELECT printf('%04d-%02d', k.m // 12, k.m % 12 + 1) AS date, k.entity_group, k.entity, k.channel, k.kpi, k.score,
       k.score - p.score AS score_pp, k.score - d.score AS score_lp
FROM k
LEFT JOIN k p ON p.entity = k.entity AND p.channel = k.channel AND p.kpi = k.kpi AND p.m = k.m - 1
LEFT JOIN k d ON d.entity = k.entity AND d.channel = k.channel AND d.kpi = k.kpi AND d.m = (k.m // 12) * 12 - 1
"""


def restated_category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales by the category of the time, beside those by today's category."""
    return sl.restated_sales(read_table(spark, base_dir, "order_lines"),
                             read_table(spark, base_dir, "product_dim_versions"))


def _moment(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST(replace({text}, '/', '-') AS TIMESTAMP) END)")


RESTATED_CATEGORY_SALES_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS id, barcode, {_moment('pay_date')} AS paid,
                  {number('quantity')} * {number('price')} AS amount FROM order_lines),
v AS (SELECT barcode, category, version, dw_id, {_moment('updated_at')} AS at FROM product_dim_versions),
n AS (SELECT barcode, category FROM v
      QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY version DESC, dw_id DESC) = 1),
t AS (SELECT l.id, v.category FROM l JOIN v ON v.barcode = l.barcode AND v.at IS NOT NULL
      WHERE l.paid IS NOT NULL AND l.amount IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY v.at <= l.paid DESC,
        CASE WHEN v.at <= l.paid THEN v.at END DESC, v.at, v.version DESC, v.dw_id DESC) = 1),
s AS (SELECT strftime(l.paid, '%Y-%m') AS month, t.category AS category_then, n.category AS category_now, l.amount
      FROM l LEFT JOIN t USING (id) LEFT JOIN n ON n.barcode = l.barcode
      WHERE l.paid IS NOT NULL AND l.amount IS NOT NULL)
SELECT month, category, SUM(amount_then) AS amount_then, SUM(amount_now) AS amount_now
FROM (SELECT month, category_then AS category, amount AS amount_then, 0 AS amount_now FROM s
      UNION ALL SELECT month, category_now, 0, amount FROM s)
GROUP BY month, category
"""


def next_week_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each customer was to order in the latest week, and whether they did."""
    return by.next_week_buyers(by.order_days(read_table(spark, base_dir, "order_lines")))
