"""Table and file readers, result writers, and tables that persist across restarts."""
