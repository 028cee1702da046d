"""Maintain the stored games and profiles: validate, merge, deduplicate, archive and export."""
