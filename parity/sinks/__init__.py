"""Writers: delimited exports, line diffs, diff reports, audit records, registers."""
