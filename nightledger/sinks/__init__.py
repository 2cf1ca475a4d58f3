"""Writers. User-facing files have fixed names; tables for downstream jobs are Parquet."""
