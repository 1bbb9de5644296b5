"""Reference SQL (DuckDB dialect) for the data-quality checks, scorecard and report."""

#: 100 x f / c rounded half to even at 4 places, on integers; 0.0 when c is 0.
_RATE = """CASE WHEN {c} = 0 THEN 0.0 ELSE CAST(
    ({f} * 1000000) // {c}
    + CASE WHEN 2 * (({f} * 1000000) % {c}) > {c}
             OR (2 * (({f} * 1000000) % {c}) = {c} AND (({f} * 1000000) // {c}) % 2 = 1)
           THEN 1 ELSE 0 END AS DOUBLE) / 10000 END"""
_TWO_PCT = ("CASE WHEN {f} = 0 THEN 'PASSED' WHEN {f} * 50 < greatest({c}, 1) THEN 'WARNING' "
            "ELSE 'FAILED' END")
_WARN = "CASE WHEN {f} = 0 THEN 'PASSED' ELSE 'WARNING' END"


def _row(dataset: str, name: str, f: str, status: str, what: str) -> str:
    return (f"SELECT '{dataset}' AS dataset, '{name}' AS check_name, load_date, "
            f"{status.format(f=f, c='n')} AS status, CAST(n AS BIGINT) AS records_checked, "
            f"CAST({f} AS BIGINT) AS records_failed, {_RATE.format(f=f, c='n')} AS failure_rate_pct, "
            f"printf('%d of %d rows {what}', {f}, n) AS details FROM {dataset}_agg")


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


def _neg(c: str) -> str:
    x = f"TRY_CAST(trim({c}, ' ') AS DOUBLE)"
    return f"COALESCE(isnan({x}) OR {x} < 0, false)"


_ORPHAN = "({c} IS NULL OR {c} NOT IN (SELECT {p} FROM {t} WHERE {p} IS NOT NULL))"

PER_LOAD_CTES = f"""
WITH store_pos_lines_agg AS (
  SELECT load_date, count(*) AS n,
         count(*) FILTER (WHERE {_blank('transaction_id')} OR {_blank('store_id')}
                          OR {_blank('product_id')}) AS not_null,
         count(*) FILTER (WHERE {_ORPHAN.format(c='store_id', p='store_id', t='store_directory')}) AS fk_store,
         count(*) FILTER (WHERE {_ORPHAN.format(c='product_id', p='product_id', t='product_master')}) AS fk_product,
         count(*) FILTER (WHERE {_neg('quantity')} OR {_neg('total_amount')}) AS negative,
         count(*) - count(DISTINCT transaction_id)
           - max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS duplicates
  FROM store_pos_lines GROUP BY load_date),
web_orders_agg AS (
  SELECT load_date, count(*) AS n,
         count(*) FILTER (WHERE {_blank('order_id')} OR {_blank('product_id')}
                          OR {_blank('shipping_region')}) AS not_null,
         count(*) FILTER (WHERE {_ORPHAN.format(c='product_id', p='product_id', t='product_master')}) AS fk_product,
         count(*) FILTER (WHERE {_neg('quantity')} OR {_neg('order_total')}) AS negative,
         count(*) - count(DISTINCT order_id)
           - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS duplicates
  FROM web_orders GROUP BY load_date),
required AS (
  SELECT t.dataset, count(c.column_name) AS present, t.needed
  FROM (VALUES ('store_pos_lines', 6), ('web_orders', 5)) t(dataset, needed)
  LEFT JOIN information_schema.columns c
    ON c.table_name = t.dataset AND (
      (t.dataset = 'store_pos_lines' AND c.column_name IN ('transaction_id', 'store_id',
        'product_id', 'quantity', 'total_amount', 'transaction_ts'))
      OR (t.dataset = 'web_orders' AND c.column_name IN ('order_id', 'product_id', 'quantity',
        'order_total', 'shipping_region')))
  GROUP BY t.dataset, t.needed)
"""

_NOT_NULL = [_row("store_pos_lines", "not_null_mandatory_fields", "not_null", _TWO_PCT,
                  "miss a mandatory value"),
             _row("web_orders", "not_null_mandatory_fields", "not_null", _TWO_PCT,
                  "miss a mandatory value")]
_FK = [_row("store_pos_lines", "referential_integrity_store_id", "fk_store", _TWO_PCT,
            "have no parent for store_id"),
       _row("store_pos_lines", "referential_integrity_product_id", "fk_product", _TWO_PCT,
            "have no parent for product_id"),
       _row("web_orders", "referential_integrity_product_id", "fk_product", _TWO_PCT,
            "have no parent for product_id")]
_NEG = [_row("store_pos_lines", "non_negative_values", "negative", _WARN,
             "hold a negative or NaN value"),
        _row("web_orders", "non_negative_values", "negative", _WARN,
             "hold a negative or NaN value")]
_DUP = [_row("store_pos_lines", "duplicate_primary_key", "duplicates", _WARN,
             "repeat an earlier key"),
        _row("web_orders", "duplicate_primary_key", "duplicates", _WARN,
             "repeat an earlier key")]
_REQ = [f"""SELECT a.dataset, 'required_columns_present' AS check_name, a.load_date,
       CASE WHEN r.needed = r.present THEN 'PASSED' ELSE 'FAILED' END AS status,
       CAST(r.needed AS BIGINT) AS records_checked,
       CAST(r.needed - r.present AS BIGINT) AS records_failed,
       {_RATE.format(f='(r.needed - r.present)', c='r.needed')} AS failure_rate_pct,
       CASE WHEN r.needed = r.present THEN ''
            ELSE 'missing columns' END AS details
FROM (SELECT DISTINCT '{ds}' AS dataset, load_date FROM {ds}) a JOIN required r USING (dataset)"""
        for ds in ("store_pos_lines", "web_orders")]

CHECK_NOT_NULL_SQL = PER_LOAD_CTES + "\nUNION ALL\n".join(_NOT_NULL)
CHECK_FOREIGN_KEY_SQL = PER_LOAD_CTES + "\nUNION ALL\n".join(_FK)
CHECK_NON_NEGATIVE_SQL = PER_LOAD_CTES + "\nUNION ALL\n".join(_NEG)
CHECK_DUPLICATE_KEYS_SQL = PER_LOAD_CTES + "\nUNION ALL\n".join(_DUP)
VALIDATE_SOURCES_SQL = PER_LOAD_CTES + "\nUNION ALL\n".join(
    [_REQ[0], _NOT_NULL[0], _FK[0], _FK[1], _NEG[0], _DUP[0],
     _REQ[1], _NOT_NULL[1], _FK[2], _NEG[1], _DUP[1]])

QUALITY_GATE_SQL = PER_LOAD_CTES + ", results AS (\n" + "\nUNION ALL\n".join(
    [_REQ[0], _NOT_NULL[0], _FK[0], _FK[1], _NEG[0], _DUP[0],
     _REQ[1], _NOT_NULL[1], _FK[2], _NEG[1], _DUP[1]]) + """)
SELECT load_date, CASE WHEN count(*) FILTER (WHERE status = 'FAILED') > 0 THEN 'FAILED'
                       ELSE 'PASSED' END AS gate,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_checks
FROM results GROUP BY load_date"""

APPEND_CHECK_LOG_SQL = PER_LOAD_CTES + ", results AS (\n" + "\nUNION ALL\n".join(
    [_REQ[0], _NOT_NULL[0], _FK[0], _FK[1], _NEG[0], _DUP[0],
     _REQ[1], _NOT_NULL[1], _FK[2], _NEG[1], _DUP[1]]) + """)
SELECT check_name, dataset, status, records_checked, records_failed, failure_rate_pct, details,
       load_date
FROM dq_check_log
WHERE load_date IS NULL OR load_date NOT IN (SELECT load_date FROM results)
UNION ALL
SELECT check_name, dataset, status, records_checked, records_failed, failure_rate_pct, details,
       load_date
FROM results"""

_TYPES = """
WITH expected(dataset, pos, column_name, spark_type) AS (VALUES
  ('store_pos_lines', 1, 'quantity', 'int'), ('store_pos_lines', 2, 'unit_price', 'double'),
  ('store_pos_lines', 3, 'total_amount', 'double'),
  ('store_pos_lines', 4, 'transaction_ts', 'timestamp'),
  ('web_orders', 1, 'quantity', 'int'), ('web_orders', 2, 'order_total', 'double')),
actual AS (
  SELECT table_name AS dataset, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'DATE' THEN 'date'
                        ELSE lower(data_type) END AS spark_type
  FROM information_schema.columns),
cmp AS (
  SELECT e.dataset, e.pos, e.column_name, e.spark_type AS want, a.spark_type AS got
  FROM expected e LEFT JOIN actual a USING (dataset, column_name)),
g AS (
  SELECT dataset, count(*) AS n, count(*) FILTER (WHERE got IS NOT NULL AND got <> want) AS f,
         string_agg(CASE WHEN got IS NOT NULL AND got <> want
                         THEN column_name || ' is ' || got || ', not ' || want END,
                    '; ' ORDER BY pos) AS mismatches
  FROM cmp GROUP BY dataset)
"""

CHECK_COLUMN_TYPES_SQL = _TYPES + f"""
SELECT dataset, 'column_type_conformance' AS check_name,
       CASE WHEN f = 0 THEN 'PASSED' ELSE 'WARNING' END AS status,
       CAST(n AS BIGINT) AS records_checked, CAST(f AS BIGINT) AS records_failed,
       {_RATE.format(f='f', c='n')} AS failure_rate_pct,
       COALESCE(mismatches, '') AS details
FROM g"""

CHECK_REQUIRED_COLUMNS_SQL = PER_LOAD_CTES + f"""
SELECT dataset, 'required_columns_present' AS check_name,
       CASE WHEN needed = present THEN 'PASSED' ELSE 'FAILED' END AS status,
       CAST(needed AS BIGINT) AS records_checked, CAST(needed - present AS BIGINT) AS records_failed,
       {_RATE.format(f='(needed - present)', c='needed')} AS failure_rate_pct,
       CASE WHEN needed = present THEN '' ELSE 'missing columns' END
         AS details
FROM required"""

DQ_SCORECARD_CTE = """
WITH scorecard AS (
  SELECT load_date, dataset, count(*) AS checks_run,
         count(*) FILTER (WHERE status = 'PASSED') AS checks_passed,
         count(*) FILTER (WHERE status = 'WARNING') AS checks_warning,
         count(*) FILTER (WHERE status = 'FAILED') AS checks_failed,
         CAST(sum(records_checked) AS BIGINT) AS total_records_checked,
         CAST(sum(records_failed) AS BIGINT) AS total_records_flagged
  FROM (SELECT DISTINCT * FROM dq_check_log WHERE load_date IS NOT NULL)
  GROUP BY load_date, dataset)
"""

DQ_SCORECARD_SQL = DQ_SCORECARD_CTE + "SELECT * FROM scorecard"

DQ_REPORT_SQL = DQ_SCORECARD_CTE + """
SELECT load_date,
       CASE WHEN sum(checks_run) = 0 THEN 0.0
            ELSE CAST(sum(checks_passed) AS DOUBLE) / sum(checks_run) END AS checks_passed_pct,
       CAST(sum(total_records_flagged) AS BIGINT) AS records_flagged,
       CASE WHEN COALESCE(sum(total_records_checked), 0) = 0 THEN 0.0
            ELSE CAST(sum(total_records_flagged) AS DOUBLE) / sum(total_records_checked) END
         AS flagged_rate
FROM scorecard GROUP BY load_date"""

DQ_CHECKS_PASSED_PCT_SQL = DQ_SCORECARD_CTE + """
SELECT COALESCE(CAST(sum(checks_passed) AS DOUBLE) / NULLIF(sum(checks_run), 0), 0.0) AS checks_passed_pct FROM scorecard"""

FIND_ORPHANS_SQL = """
SELECT * FROM store_pos_lines
WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM store_directory
                                           WHERE store_id IS NOT NULL)"""

READ_LOAD_SQL = "SELECT * FROM store_pos_lines WHERE load_date = DATE '2025-06-15'"

PUBLISH_SCORECARD_HISTORY_SQL = DQ_SCORECARD_SQL.replace("FROM dq_check_log", f"FROM ({APPEND_CHECK_LOG_SQL}) AS appended")
