"""parity: verify that a copy of a dataset matches its original, at cluster scale.

Everything is expressed with DataFrame operations so Catalyst plans the
scans, shuffles and joins.  The packages are:

* ``parity.sources``   -- readers: parquet/catalog tables, line datasets,
  raw delimited exports, JDBC extracts, column catalogs.
* ``parity.operators`` -- DataFrame -> DataFrame building blocks: keyed
  comparison, line diff, schema gate, sampling, fingerprints, repair.
* ``parity.functions`` -- column expressions shared by the operators
  (row rendering, escaping, key text, normalisation).
* ``parity.sinks``     -- writers: delimited exports, diff reports, audit
  history, sample register snapshots.
* ``parity.plans``     -- end-to-end jobs (full, sample and count
  verification, file comparisons) and the named reports built on them.
* ``parity.streaming`` -- Structured Streaming variants that keep a
  comparison current while the copy is still arriving.
"""

__version__ = "0.1.0"
