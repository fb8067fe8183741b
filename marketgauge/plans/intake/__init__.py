"""Ingest and clean raw field office submissions into the survey data used for scoring."""
