"""Named jobs taking a session and a path (a folder of tables or the files to read), with DuckDB statements."""
