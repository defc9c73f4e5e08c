"""Publishing reports to month-partitioned tables."""
