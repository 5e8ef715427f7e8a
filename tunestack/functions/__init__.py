"""Column expressions used by the operators, plus the small per-page HTML helper."""
