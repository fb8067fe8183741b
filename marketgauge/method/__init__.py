"""Declarative definition of the scoring method: column roles, indicators, bands, pillars and weights."""
