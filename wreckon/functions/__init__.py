"""Column expressions for raw crash records, in which every column is a string."""
