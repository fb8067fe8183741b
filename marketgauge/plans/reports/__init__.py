"""Score reports: audits, area rollups, rankings, trends and scoring method diagnostics."""
