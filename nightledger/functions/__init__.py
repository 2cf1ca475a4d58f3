"""Column expressions that use Spark's built-in functions. Malformed input returns null."""
