"""Reading messages and tables, writing and maintaining tables, the catalog,
JSON export and publishing."""
