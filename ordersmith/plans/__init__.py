"""The ETL run, the named jobs and their SQL restatements."""
