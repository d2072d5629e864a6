"""Table readers: declared-schema scans, incremental filters, caller queries, JDBC."""
