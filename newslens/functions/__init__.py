"""Column expressions shared by the operators: parsing, code lookups, statistics."""
