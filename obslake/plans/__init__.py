"""Jobs: each reads the stored tables from a folder and runs one query."""
