"""Column-level building blocks made only of built-in Spark expressions."""
