"""Column expressions: each takes columns and gives a column, evaluated inside the JVM."""
