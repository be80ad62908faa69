"""Table schemas, CSV staging, the Parquet catalog and report output."""
