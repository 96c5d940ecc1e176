"""Reference SQL (DuckDB dialect) stating what the line diff reports return."""

_LINES = """
WITH stacked AS (
  SELECT 1 AS side, regexp_replace(line, '\\r$', '') AS line FROM lines_src
  UNION ALL SELECT 2 AS side, regexp_replace(line, '\\r$', '') AS line FROM lines_dst
), counts AS (
  SELECT line, CAST(count(*) FILTER (WHERE side = 1) AS BIGINT) AS src_n,
         CAST(count(*) FILTER (WHERE side = 2) AS BIGINT) AS dst_n
  FROM stacked GROUP BY line
)
"""

READ_LINES_SQL = "SELECT regexp_replace(line, '\\r$', '') AS line FROM lines_dst"

TAGGED_UNION_SQL = "SELECT line, 1 AS side FROM lines_src UNION ALL SELECT line, 2 AS side FROM lines_dst"

LINE_COUNTS_PER_SIDE_SQL = _LINES + "SELECT line, src_n, dst_n FROM counts"

COMPARE_TEXT_FILES_SQL = _LINES + """
SELECT line, CASE WHEN src_n > dst_n THEN 1 ELSE 2 END AS side, src_n, dst_n FROM counts WHERE src_n <> dst_n
"""

DIFF_LINES_PAIR_SQL = _LINES + """
SELECT line, CASE WHEN dst_n > 0 THEN 2 ELSE 1 END AS side, src_n, dst_n FROM counts WHERE src_n + dst_n <> 2
"""

LINE_DIFF_SUMMARY_SQL = _LINES + """
SELECT CAST(count(*) AS BIGINT) AS distinct_lines,
       CAST(count(*) FILTER (WHERE src_n = dst_n) AS BIGINT) AS equal_lines,
       CAST(count(*) FILTER (WHERE dst_n = 0) AS BIGINT) AS source_only_lines,
       CAST(count(*) FILTER (WHERE src_n = 0) AS BIGINT) AS dest_only_lines,
       CAST(count(*) FILTER (WHERE src_n > 0 AND dst_n > 0 AND src_n <> dst_n) AS BIGINT) AS count_mismatch_lines,
       CAST(coalesce(sum(src_n), 0) AS BIGINT) AS src_rows, CAST(coalesce(sum(dst_n), 0) AS BIGINT) AS dst_rows
FROM counts
"""

DUPLICATE_LINES_REPORT_SQL = _LINES + """
SELECT 1 AS side, line, src_n AS copies, dst_n AS other_side_copies FROM counts WHERE src_n > 1
UNION ALL
SELECT 2 AS side, line, dst_n AS copies, src_n AS other_side_copies FROM counts WHERE dst_n > 1
"""

WRITE_LINE_DIFF_SQL = _LINES + """
SELECT line || chr(9) || CASE WHEN src_n > dst_n THEN '1' ELSE '2' END AS text_out FROM counts WHERE src_n <> dst_n
"""

APPROX_LINE_DIFF_COUNT_SQL = _LINES + """
SELECT CAST(count(*) FILTER (WHERE src_n <> dst_n) AS BIGINT) AS est_diff_lines,
       CAST(count(*) FILTER (WHERE src_n > 0) AS BIGINT) AS est_distinct_src,
       CAST(count(*) FILTER (WHERE dst_n > 0) AS BIGINT) AS est_distinct_dst
FROM counts
"""

UNMATCHED_LINES_BY_FILE_SQL = """
WITH l AS (
  SELECT 1 AS side, file_name, regexp_replace(line, '\\r$', '') AS line FROM lines_src
  UNION ALL SELECT 2 AS side, file_name, regexp_replace(line, '\\r$', '') AS line FROM lines_dst
), presence AS (
  SELECT line, bool_or(side = 1) AS in_src, bool_or(side = 2) AS in_dst FROM l GROUP BY line
)
SELECT side, file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE (side = 1 AND NOT in_dst) OR (side = 2 AND NOT in_src)) AS BIGINT) AS unmatched_lines
FROM l JOIN presence USING (line) GROUP BY side, file_name
"""
