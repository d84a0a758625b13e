"""Column expressions for row-level business rules. All of them run in the JVM."""
