"""Readers: tables, line datasets, raw delimited exports, JDBC extracts, catalogs."""
