"""Reference SQL (DuckDB) for jobs over all catalogued tables."""

FIND_TYPE_LOSSES_SQL = r"""
WITH cells AS (
  SELECT c.instance_name, c.schema_name, c.table_name, c.position, c.column_name, c.data_type,
         string_split(l.line, chr(1))[c.position] AS cell,
         TRY_CAST(regexp_extract(c.data_type, '^decimal\((\d+), ?(\d+)\)$', 1) AS INT) AS digits,
         TRY_CAST(regexp_extract(c.data_type, '^decimal\((\d+), ?(\d+)\)$', 2) AS INT) AS scale
  FROM column_catalog c
  JOIN table_lines l USING (instance_name, schema_name, table_name)
  WHERE c.side = 2 AND l.side = 2),
judged AS (
  SELECT *, CASE
    WHEN data_type IN ('tinyint', 'int', 'bigint') THEN
      regexp_full_match(cell, '-?[0-9]+') AND coalesce(TRY_CAST(cell AS HUGEINT) BETWEEN
        CASE data_type WHEN 'tinyint' THEN -128 WHEN 'int' THEN -2147483648 ELSE -9223372036854775808 END AND
        CASE data_type WHEN 'tinyint' THEN 127 WHEN 'int' THEN 2147483647 ELSE 9223372036854775807 END, false)
    WHEN data_type = 'timestamp' THEN
      regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?') AND TRY_CAST(cell[1:19] AS TIMESTAMP) IS NOT NULL
    WHEN digits IS NOT NULL THEN
      regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
      AND length(ltrim(ltrim(string_split(cell, '.')[1], '-'), '0')) <= digits - scale
      AND length(coalesce(string_split(cell, '.')[2], '')) <= scale
    ELSE true END AS fits
  FROM cells WHERE cell IS NOT NULL AND cell <> '\N')
SELECT instance_name, schema_name, table_name, position, column_name, data_type,
       count(*) AS filled_cells, count(*) FILTER (NOT fits) AS lost_cells
FROM judged GROUP BY ALL HAVING count(*) FILTER (NOT fits) > 0
"""
