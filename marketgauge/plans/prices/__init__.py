"""Price monitoring: levels, changes over time and outlier detection."""
