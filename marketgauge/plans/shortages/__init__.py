"""Duration and co-occurrence of item shortages in markets."""
