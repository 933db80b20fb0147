"""Reading landed inputs and reading or writing the warehouse's Parquet and CSV tables."""
