"""Jobs: the medallion builds, the refresh entry points and the report queries."""
