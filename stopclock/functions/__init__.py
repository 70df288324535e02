"""Column expressions. All use Spark's built-in functions only, so none starts a Python worker."""
