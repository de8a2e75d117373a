"""Column expressions used across the pipeline; all stay JVM-side."""
