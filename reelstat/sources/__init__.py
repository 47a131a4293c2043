"""Table binding, JDBC reads, file formats, landed zones, keyed tables and the feed API fetch."""
