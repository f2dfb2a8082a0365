"""Column expressions for text and batch time. All of them run in the JVM."""
