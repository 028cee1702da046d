"""Transform raw API responses into games and profiles.

A crawl follows links from titles to players, tournaments, rounds, groups and finally games.
Fetching happens upstream; these jobs start from the raw payloads table.
"""
