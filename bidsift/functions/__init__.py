"""Column expressions (JVM-side) and the small HTML helper used inside tasks."""
