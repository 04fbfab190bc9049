"""Data quality checks on the collector's data: completeness, gaps and database constraints."""
