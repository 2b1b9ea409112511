"""Reading tables and raw feed files, and writing reports."""
