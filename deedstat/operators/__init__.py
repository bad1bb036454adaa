"""Generic DataFrame operators that take column names and contain no property sales logic."""
