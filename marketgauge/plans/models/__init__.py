"""Statistical models. Each estimate is reproducible and is evaluated against held-out data."""
