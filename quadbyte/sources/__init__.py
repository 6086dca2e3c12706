"""Sources and sinks: packed files, tables of received blocks, and stored Parquet tables."""
