"""Reference SQL (DuckDB dialect) for the silver tables, the fact and the quarantine.

Each constant states, over the raw source tables registered as views under
their own names, what the matching operator returns.  The tests run both and
compare.  The SQL is written from the table rules, not from the operators:
window ``ROW_NUMBER`` picks survivors where the operators use an aggregate.
"""

# Parsing rules shared by the statements below.
_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
       "[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")
_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")
_DEC = "TRY_CAST(trim(CAST({c} AS VARCHAR), ' ') AS DECIMAL(18,2))"
_INT = "TRY_CAST(trunc(TRY_CAST(trim(CAST({c} AS VARCHAR), ' ') AS DECIMAL(38,10))) AS INTEGER)"
_FLAG = ("CASE WHEN lower(trim(CAST({c} AS VARCHAR), ' ')) IN ('1', 'true') THEN 1 "
         "WHEN lower(trim(CAST({c} AS VARCHAR), ' ')) IN ('0', 'false') THEN 0 END")
_BLANK = "({c} IS NULL OR trim({c}, ' ') = '')"
_TITLE = ("array_to_string(list_transform(string_split(lower(trim({c}, ' ')), ' '), "
          "lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')")


def _f(template: str, c: str) -> str:
    return template.format(c=c)


STORE_TYPED_CTE = f"""
store_typed AS (
  SELECT transaction_id, store_id, product_id,
         {_f(_INT, 'quantity')} AS quantity,
         {_f(_DEC, 'unit_price')} AS unit_price,
         TRY_CAST(trim(discount_pct, ' ') AS DECIMAL(5,2)) AS discount_pct,
         {_f(_DEC, 'total_amount')} AS total_raw,
         payment_method,
         {_f(_TS, 'transaction_ts')} AS transaction_ts,
         customer_id, load_date
  FROM store_pos_lines),
store_imputed AS (
  SELECT * EXCLUDE (total_raw),
         COALESCE(total_raw, CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price
                  * CAST(100 - discount_pct AS DECIMAL(6,2)) * 0.01, 2) AS DECIMAL(18,2))) AS total_amount,
         CAST(transaction_ts AS DATE) AS sale_date,
         'In-Store' AS channel
  FROM store_typed),
store_flagged AS (
  SELECT *,
         {_f(_BLANK, 'transaction_id')} AS r_missing_id,
         COALESCE(quantity <= 0, false) AS r_bad_quantity,
         total_amount IS NULL AS r_missing_total,
         COALESCE(total_amount < 0, false) AS r_negative_total,
         transaction_ts IS NULL AS r_bad_time,
         store_id IS NULL OR store_id NOT IN (SELECT store_id FROM store_directory
                                              WHERE store_id IS NOT NULL) AS r_orphan_store
  FROM store_imputed),
store_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
           transaction_ts ASC NULLS LAST, store_id ASC NULLS LAST, product_id ASC NULLS LAST,
           quantity ASC NULLS LAST, unit_price ASC NULLS LAST, discount_pct ASC NULLS LAST,
           total_amount ASC NULLS LAST, payment_method ASC NULLS LAST,
           customer_id ASC NULLS LAST, load_date ASC NULLS LAST) AS rn
  FROM store_flagged
  WHERE NOT (r_missing_id OR r_bad_quantity OR r_missing_total OR r_negative_total
             OR r_bad_time OR r_orphan_store)),
store_sales AS (
  SELECT transaction_id, store_id, product_id, quantity, unit_price, discount_pct, total_amount,
         payment_method, transaction_ts, customer_id, sale_date, channel, load_date
  FROM store_ranked WHERE rn = 1)"""

API_RECORDS_CTE = """
api_pages AS (
  SELECT page_id, load_date, body FROM order_api_pages
  WHERE json_valid(body) AND json_type(body, '$.orders') = 'ARRAY'),
api_elems AS (
  SELECT p.page_id, p.load_date, CAST(g.i AS INTEGER) AS position,
         json_extract(p.body, '$.orders[' || g.i || ']') AS o
  FROM api_pages p, LATERAL (SELECT unnest(range(CAST(json_array_length(p.body, '$.orders') AS BIGINT))) AS i) g),
api_records AS (
  SELECT page_id, position, load_date,
         json_extract_string(o, '$.order_id') AS order_id,
         json_extract_string(o, '$.product_id') AS product_id,
         CASE WHEN regexp_full_match(trim(json_extract_string(o, '$.quantity'), ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(o, '$.quantity'), ' ') AS INTEGER) END AS quantity,
         TRY_CAST(trim(json_extract_string(o, '$.unit_price'), ' ') AS DECIMAL(18,2)) AS unit_price,
         json_extract_string(o, '$.shipping_region') AS shipping_region,
         json_extract_string(o, '$.channel') AS channel,
         TRY_CAST(trim(json_extract_string(o, '$.order_total'), ' ') AS DECIMAL(18,2)) AS order_total,
         json_extract_string(o, '$.order_ts') AS order_ts,
         json_extract_string(o, '$.customer_id') AS customer_id,
         CASE WHEN lower(json_extract_string(o, '$.is_returned')) IN ('1', 'true') THEN 1
              WHEN lower(json_extract_string(o, '$.is_returned')) IN ('0', 'false') THEN 0
         END AS is_returned
  FROM api_elems)"""

ONLINE_TYPED_CTE = f"""
online_typed AS (
  SELECT order_id, product_id, {_f(_INT, 'quantity')} AS quantity, {_f(_DEC, 'unit_price')} AS unit_price,
         shipping_region, channel, {_f(_DEC, 'order_total')} AS order_total,
         {_f(_TS, 'order_ts')} AS order_ts, customer_id, {_f(_FLAG, 'is_returned')} AS is_returned,
         load_date, 'web_orders' AS dataset
  FROM web_orders
  UNION ALL
  SELECT order_id, product_id, quantity, unit_price, shipping_region, channel, order_total,
         {_f(_TS, 'order_ts')} AS order_ts, customer_id, is_returned, load_date,
         'order_api_pages' AS dataset
  FROM api_records),
online_flagged AS (
  SELECT *, CAST(order_ts AS DATE) AS sale_date,
         {_f(_BLANK, 'order_id')} AS r_missing_id,
         {_f(_BLANK, 'shipping_region')} AS r_missing_region,
         (quantity IS NULL OR quantity <= 0) AS r_bad_quantity,
         order_total IS NULL AS r_missing_total,
         COALESCE(order_total < 0, false) AS r_negative_total,
         product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_master
                                                  WHERE product_id IS NOT NULL) AS r_orphan_product
  FROM online_typed),
online_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
           order_ts ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST,
           unit_price ASC NULLS LAST, order_total ASC NULLS LAST, shipping_region ASC NULLS LAST,
           channel ASC NULLS LAST, customer_id ASC NULLS LAST, is_returned ASC NULLS LAST,
           load_date ASC NULLS LAST) AS rn
  FROM online_flagged
  WHERE NOT (r_missing_id OR r_missing_region OR r_bad_quantity OR r_missing_total
             OR r_negative_total OR r_orphan_product)),
online_sales AS (
  SELECT order_id, product_id, quantity, unit_price, shipping_region, channel, order_total,
         order_ts, customer_id, is_returned, sale_date, load_date, dataset
  FROM online_ranked WHERE rn = 1)"""

MASTER_CTE = f"""
catalog_typed AS (
  SELECT product_id, product_name, {_f(_TITLE, 'category')} AS category, sub_category,
         {_f(_DEC, 'unit_cost')} AS unit_cost, {_f(_DEC, 'unit_price')} AS unit_price, supplier,
         {_f(_DATE, 'launch_date')} AS launch_date
  FROM product_master),
catalog AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
             launch_date ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST,
             sub_category ASC NULLS LAST, unit_cost ASC NULLS LAST, unit_price ASC NULLS LAST,
             supplier ASC NULLS LAST) AS rn
    FROM catalog_typed WHERE unit_price IS NOT NULL) WHERE rn = 1),
stores_typed AS (
  SELECT store_id, store_name, trim(region, ' ') AS region, country, store_type,
         {_f(_DATE, 'opened_date')} AS opened_date
  FROM store_directory),
store_master AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY
             store_name ASC NULLS LAST, region ASC NULLS LAST, country ASC NULLS LAST,
             store_type ASC NULLS LAST, opened_date ASC NULLS LAST) AS rn
    FROM stores_typed) WHERE rn = 1)"""

FACT_CTE = """
fact_all AS (
  SELECT s.transaction_id AS sale_id, s.store_id, s.product_id, s.quantity, s.unit_price,
         s.total_amount, s.sale_date, 'In-Store' AS channel, s.customer_id, m.region
  FROM store_sales s LEFT JOIN store_master m ON s.store_id = m.store_id
  UNION ALL
  SELECT order_id, CAST(NULL AS VARCHAR), product_id, quantity, unit_price, order_total, sale_date,
         'Online', customer_id, shipping_region
  FROM online_sales),
fact AS (
  SELECT * FROM fact_all
  WHERE region IS NOT NULL AND trim(region, ' ') <> '' AND trim(region, ' ') <> 'NaN'),
enriched AS (
  SELECT f.*, c.product_name, c.category, c.sub_category, c.unit_cost
  FROM fact f LEFT JOIN catalog c ON f.product_id = c.product_id)"""

#: Every CTE from the raw views to ``enriched``.
SILVER_CTES = ("WITH " + STORE_TYPED_CTE.strip() + ",\n" + API_RECORDS_CTE.strip() + ",\n"
               + ONLINE_TYPED_CTE.strip() + ",\n" + MASTER_CTE.strip() + ",\n"
               + FACT_CTE.strip() + "\n")

CLEANSE_STORE_SALES_SQL = SILVER_CTES + """
SELECT transaction_id, store_id, product_id, quantity, unit_price, discount_pct, total_amount,
       payment_method, transaction_ts, customer_id, sale_date, channel
FROM store_sales"""

CLEANSE_ONLINE_SALES_SQL = SILVER_CTES + """
SELECT order_id, product_id, quantity, unit_price, shipping_region, channel, order_total,
       order_ts, customer_id, is_returned, sale_date
FROM online_sales"""

CLEANSE_PRODUCT_CATALOG_SQL = SILVER_CTES + "SELECT * FROM catalog"

CLEANSE_STORE_MASTER_SQL = SILVER_CTES + "SELECT * FROM store_master"

BUILD_SALES_UNIFIED_SQL = SILVER_CTES + "SELECT * FROM fact"

ENRICH_PRODUCTS_SQL = SILVER_CTES + "SELECT * FROM enriched"

FLATTEN_ORDER_PAGES_SQL = SILVER_CTES + """
SELECT page_id, position, load_date, order_id, product_id, quantity, unit_price, shipping_region,
       channel, order_total, order_ts, customer_id, is_returned
FROM api_records"""

SLICE_BY_DIMENSIONS_SQL = SILVER_CTES + """
SELECT * FROM enriched
WHERE sale_date BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
  AND region IN ('Benelux', 'Iberia') AND channel = 'Online'"""

QUARANTINE_REJECTS_SQL = SILVER_CTES + """,
store_reasons AS (
  SELECT 'store_pos_lines' AS dataset, transaction_id AS record_id, load_date,
         list_filter([CASE WHEN r_missing_id THEN 'missing_id' END,
                      CASE WHEN r_bad_quantity THEN 'bad_quantity' END,
                      CASE WHEN r_missing_total THEN 'missing_total' END,
                      CASE WHEN r_negative_total THEN 'negative_total' END,
                      CASE WHEN r_bad_time THEN 'bad_time' END,
                      CASE WHEN r_orphan_store THEN 'orphan_store' END], lambda x: x IS NOT NULL) AS reasons
  FROM store_flagged),
online_reasons AS (
  SELECT dataset, order_id AS record_id, load_date,
         list_filter([CASE WHEN r_missing_id THEN 'missing_id' END,
                      CASE WHEN r_missing_region THEN 'missing_region' END,
                      CASE WHEN r_bad_quantity THEN 'bad_quantity' END,
                      CASE WHEN r_missing_total THEN 'missing_total' END,
                      CASE WHEN r_negative_total THEN 'negative_total' END,
                      CASE WHEN r_orphan_product THEN 'orphan_product' END], lambda x: x IS NOT NULL) AS reasons
  FROM online_flagged)
SELECT * FROM store_reasons WHERE len(reasons) > 0
UNION ALL
SELECT 'store_pos_lines', transaction_id, load_date, ['duplicate'] FROM store_ranked WHERE rn > 1
UNION ALL
SELECT 'store_pos_lines', s.transaction_id, s.load_date, ['missing_region']
FROM store_sales s LEFT JOIN store_master m ON s.store_id = m.store_id
WHERE m.region IS NULL OR trim(m.region, ' ') = '' OR trim(m.region, ' ') = 'NaN'
UNION ALL
SELECT * FROM online_reasons WHERE len(reasons) > 0
UNION ALL
SELECT dataset, order_id, load_date, ['duplicate'] FROM online_ranked WHERE rn > 1
UNION ALL
SELECT dataset, order_id, load_date, ['missing_region'] FROM online_sales
WHERE trim(shipping_region, ' ') = 'NaN'"""
