"""I/O for CSV exports, Parquet tables and the shared working directory."""
