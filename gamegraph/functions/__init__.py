"""Column expressions for games, PGN text, JSON records and timestamps."""
