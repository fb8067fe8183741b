"""Row-level and aggregate column expressions, all evaluated in the JVM."""
