"""Column expressions built from Spark functions: string and batch predicates, dates and width checks."""
