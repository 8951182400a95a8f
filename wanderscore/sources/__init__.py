"""Table readers and writers for Hadoop-compatible file systems and JDBC databases."""
