"""Jobs: each reads a folder of stored tables (one ``{name}.parquet`` per table)
and returns the result DataFrame of one named computation."""
