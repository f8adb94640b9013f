"""Column expressions: per-row formulas and reusable aggregates."""
