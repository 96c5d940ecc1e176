"""DataFrame -> DataFrame building blocks of a reconciliation."""
