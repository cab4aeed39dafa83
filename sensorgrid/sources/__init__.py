"""Table schemas, readers for the raw tables, and sinks for job output."""
