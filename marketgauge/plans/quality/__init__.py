"""Data quality checks on answers, fieldwork and market names, to run before relying on the scores."""
