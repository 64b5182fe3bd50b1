"""Column helpers built from Spark SQL expressions."""
