"""Exact and sketch-based statistics on PGN text, openings, players and ratings."""
