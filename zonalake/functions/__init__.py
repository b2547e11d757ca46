"""Column-expression builders used inside the jobs (all JVM-side)."""
