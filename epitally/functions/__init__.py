"""Column expressions. All run in the JVM and return null for malformed input instead of raising an error."""
