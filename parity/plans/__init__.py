"""End-to-end jobs and named reports over a workspace folder of tables.

A *workspace* is a folder holding the tables of one verification setup as
``<name>.parquet``: ``replica_src`` (the source table), ``replica_dst`` (its
warehouse copy), ``lines_src`` / ``lines_dst`` (raw text exports of another
table pair), ``column_catalog``, ``sample_check`` (the sample register) and
``verify_data`` (the audit history).  Every job here takes
``(spark, folder)`` plus keyword parameters with repeatable defaults.
"""
