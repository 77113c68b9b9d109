"""Column expressions composed of built-in Spark functions that run in the JVM."""
