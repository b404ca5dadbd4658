"""Ready-to-run jobs.  Each takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns the result as a DataFrame."""
