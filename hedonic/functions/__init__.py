"""Column-expression helpers made of Spark built-in functions."""
