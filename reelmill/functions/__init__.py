"""Column expressions composed of Spark built-in functions. They never raise on invalid input."""
