"""Reference SQL (DuckDB dialect): streaming jobs end equal to their batch counterparts."""

from parity.plans.exports_sql import _parsed, _value
from parity.plans.keyed_sql import COMPARE_ROWS_SQL, COUNT_COMPARE_BY_BRANCH_SQL
from parity.plans.lines_sql import COMPARE_TEXT_FILES_SQL

STREAMING_VERIFY_COPY_SQL = COMPARE_ROWS_SQL
STREAMING_COUNT_BY_BRANCH_SQL = COUNT_COMPARE_BY_BRANCH_SQL
STREAMING_LINE_DIFF_SQL = COMPARE_TEXT_FILES_SQL

_TOKENS = ["null", "\\N"]
STREAMING_EXPORT_VALIDATION_SQL = f"""
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS id,
       {", ".join(f"{_value(i + 2, _TOKENS)} AS nam{i + 1}" for i in range(10))},
       CAST({_value(12, _TOKENS)} AS TIMESTAMP) AS datetime
FROM ({_parsed('lines_dst', _TOKENS)}) WHERE reason IS NULL
"""
