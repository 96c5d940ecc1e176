"""Reference SQL (DuckDB) for jobs over the delivered ledger."""

EXPLAIN_DIFFERENCES_SQL = """
WITH known AS (SELECT DISTINCT account_id, branch, currency, entry_no, amount_cents, status, remark, booked_at, true AS known FROM ledger_src),
judged AS (
  SELECT row_number() OVER () AS n, s.known IS NULL AS bad,
         [CAST(d.delivery_no AS VARCHAR), d.branch, d.currency, d.status, strftime(d.booked_at, '%Y-%m')] AS vals
  FROM ledger_dst d LEFT JOIN known s
    ON s.account_id = d.account_id AND s.currency = d.currency AND s.entry_no = d.entry_no
   AND s.branch IS NOT DISTINCT FROM d.branch AND s.amount_cents IS NOT DISTINCT FROM d.amount_cents
   AND s.status IS NOT DISTINCT FROM d.status AND s.remark IS NOT DISTINCT FROM d.remark
   AND s.booked_at IS NOT DISTINCT FROM d.booked_at),
parts AS (
  SELECT n, bad, place, ['delivery_no', 'branch', 'currency', 'status', 'month'][place] AS attribute, vals[place] AS value
  FROM judged, range(1, 6) AS places(place)),
whole AS (SELECT count(*) AS all_rows, count(*) FILTER (bad) AS all_bad FROM judged),
single AS (SELECT attribute, value, count(*) AS n, count(*) FILTER (bad) AS b FROM parts GROUP BY ALL),
pairs AS (
  SELECT p.attribute AS a1, p.value AS v1, q.attribute AS a2, q.value AS v2, count(*) AS n, count(*) FILTER (p.bad) AS b
  FROM parts p JOIN parts q ON p.n = q.n AND p.place < q.place GROUP BY ALL)
SELECT attribute AS attribute_1, value AS value_1, NULL AS attribute_2, NULL AS value_2, n AS row_count, b AS bad_rows
FROM single, whole WHERE n >= 50 AND b > 0 AND b * all_rows >= 2 * all_bad * n
UNION ALL
SELECT a1, v1, a2, v2, p.n, p.b
FROM pairs p
JOIN single s ON s.attribute = a1 AND s.value IS NOT DISTINCT FROM v1
JOIN single t ON t.attribute = a2 AND t.value IS NOT DISTINCT FROM v2, whole
WHERE p.n >= 50 AND p.b > 0 AND p.b * all_rows >= 2 * all_bad * p.n AND p.b * s.n >= 2 * s.b * p.n AND p.b * t.n >= 2 * t.b * p.n
"""
