"""Generic DataFrame operations that take column names as arguments and contain no stock or order logic."""
