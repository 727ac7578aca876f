"""Column expressions: coercion, rounding, tiers, strict aggregates, quantiles."""
