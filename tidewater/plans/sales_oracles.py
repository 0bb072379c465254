"""Reference SQL (DuckDB dialect) stating what the sales and SQL jobs return."""

DISTINCT_SALES_CATEGORIES = "SELECT DISTINCT category FROM sales_orders"

MONTHLY_SALES_BY_CATEGORY = """
SELECT CAST(date_trunc('month', order_datetime) AS DATE) AS month,
       CAST(sum(CAST(sales AS DECIMAL(20, 2))) AS DOUBLE) AS sales_usd, category
FROM sales_orders
WHERE category LIKE '%' AND lpad(CAST(year(order_datetime) AS VARCHAR), 4, '0') LIKE '%'
GROUP BY ALL
ORDER BY sales_usd DESC NULLS LAST
"""

POSITIVE_SALES = """
SELECT order_id AS id, item AS name, sales AS value,
       TIMESTAMPTZ '2024-04-01 00:00:00+00' AS processed_at
FROM sales_orders WHERE sales > 0
"""

WOOL_ORDERS_OVER_FIFTY = """
SELECT order_id, category, sales FROM sales_orders WHERE category = '100% Wool' AND sales >= 50
"""

TOP_BOARD_GAMES_ORDER = """
SELECT order_id, sales FROM sales_orders WHERE category = 'Board Games'
ORDER BY sales DESC NULLS LAST, order_id ASC LIMIT 1
"""

ORDERS_BEFORE_2022 = """
SELECT order_id, order_datetime, category, sales FROM sales_orders
WHERE order_datetime < TIMESTAMP '2022-01-01 00:00:00'
"""

GARDEN_RECATEGORISED_ORDERS = """
SELECT order_id, order_datetime,
       CASE WHEN lower(trim(category)) = 'garden' THEN 'Garden' ELSE category END AS category,
       sales,
       CASE WHEN lower(trim(category)) = 'garden' THEN category || ': ' || item ELSE item END
           AS item
FROM sales_orders
"""

ORDERS_WITHOUT_REFUNDS = """
SELECT order_id, order_datetime, category, sales, item FROM sales_orders
WHERE NOT coalesce(sales < 0, false)
"""

ORACLES = {
    "sales_categories": DISTINCT_SALES_CATEGORIES,
    "orders_by_category": MONTHLY_SALES_BY_CATEGORY,
    "positive_values": POSITIVE_SALES,
    "sql_parameter_query": WOOL_ORDERS_OVER_FIFTY,
    "sql_first_row": TOP_BOARD_GAMES_ORDER,
    "sql_create_insert": ORDERS_BEFORE_2022,
    "bulk_update_rows": GARDEN_RECATEGORISED_ORDERS,
    "bulk_delete_rows": ORDERS_WITHOUT_REFUNDS,
}
