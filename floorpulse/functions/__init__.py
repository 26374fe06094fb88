"""Column expressions shared by the operators, implemented entirely with Spark built-ins."""
