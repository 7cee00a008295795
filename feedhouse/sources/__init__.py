"""Sources: the landed tables, HTTP fetching, fetch validation, landing and CSV scans."""
