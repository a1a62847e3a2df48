"""Column expressions. All use Spark's built-in functions and return null instead of raising on invalid input."""
