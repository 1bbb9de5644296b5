"""Reference SQL (DuckDB dialect) for the wholesale order lines."""

ONBOARD_WHOLESALE_ORDERS_SQL = """
WITH typed AS (
  SELECT l.*, o_custkey, CAST(o_orderdate AS DATE) AS sale_date, r_name AS region,
         TRY_CAST(CAST(l_quantity AS VARCHAR) AS DECIMAL(18,4)) AS q, TRY_CAST(CAST(l_extendedprice AS VARCHAR) AS DECIMAL(18,4)) AS p,
         TRY_CAST(CAST(l_discount AS VARCHAR) AS DECIMAL(7,6)) AS d
  FROM lineitem l LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
       LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey),
valid AS (
  SELECT *, concat_ws('-', l_orderkey, l_linenumber, l_partkey, l_suppkey) AS sale_id, CAST(trunc(q) AS INTEGER) AS quantity,
         CAST(round(p * (1 - d), 2) AS DECIMAL(18,2)) AS total_amount
  FROM typed WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
    AND region IS NOT NULL AND l_partkey IN (SELECT p_partkey FROM part))
SELECT sale_id, CAST(NULL AS VARCHAR) AS store_id, CAST(l_partkey AS VARCHAR) AS product_id, quantity,
       CAST((2 * CAST(p * 10000 AS HUGEINT) * 100 + CAST(q * 10000 AS HUGEINT)) // (2 * CAST(q * 10000 AS HUGEINT)) AS DECIMAL(18,0)) / 100 AS unit_price,
       total_amount, sale_date, 'Wholesale' AS channel, CAST(o_custkey AS VARCHAR) AS customer_id, region
FROM valid WHERE quantity >= 1 AND total_amount >= 0
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY q NULLS LAST, p NULLS LAST, d NULLS LAST) = 1"""

VALIDATE_ORDER_LINES_SQL = """
WITH n AS (SELECT count(*) AS n FROM lineitem),
failed AS (
  SELECT 'not_null_mandatory_fields' AS check_name, 'miss a mandatory value' AS what, 'FAILED' AS worst, count(*) AS f FROM lineitem WHERE l_orderkey IS NULL OR l_partkey IS NULL OR l_quantity IS NULL
  UNION ALL SELECT 'referential_integrity_l_orderkey', 'have no parent for l_orderkey', 'FAILED', count(*) FROM lineitem WHERE NOT EXISTS (SELECT 1 FROM orders WHERE o_orderkey = l_orderkey)
  UNION ALL SELECT 'referential_integrity_l_partkey', 'have no parent for l_partkey', 'FAILED', count(*) FROM lineitem WHERE NOT EXISTS (SELECT 1 FROM part WHERE p_partkey = l_partkey)
  UNION ALL SELECT 'referential_integrity_l_suppkey', 'have no parent for l_suppkey', 'FAILED', count(*) FROM lineitem WHERE NOT EXISTS (SELECT 1 FROM supplier WHERE s_suppkey = l_suppkey)
  UNION ALL SELECT 'non_negative_values', 'hold a negative or NaN value', 'WARNING', count(*) FROM lineitem WHERE l_quantity < 0 OR isnan(l_quantity) OR l_extendedprice < 0 OR isnan(l_extendedprice)
  UNION ALL SELECT 'duplicate_primary_key', 'repeat an earlier key', 'WARNING', (SELECT n FROM n) - count(*) FROM (SELECT DISTINCT l_orderkey, l_linenumber, l_partkey, l_suppkey FROM lineitem))
SELECT 'lineitem' AS dataset, check_name,
       CASE WHEN f = 0 THEN 'PASSED' WHEN worst = 'WARNING' OR f * 100 < 2 * n THEN 'WARNING' ELSE 'FAILED' END AS status,
       n AS records_checked, f AS records_failed, round_even(100.0 * f / n, 4) AS failure_rate_pct,
       f || ' of ' || n || ' rows ' || what AS details
FROM failed, n
UNION ALL SELECT 'lineitem', 'required_columns_present', 'PASSED', 7, 0, 0.0, ''"""
