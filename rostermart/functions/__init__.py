"""Column expressions for the business rules. All of them run inside the JVM."""
