"""Column expressions. All use built-in Spark functions, so none starts a Python worker."""
