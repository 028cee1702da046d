"""DataFrame-based graph algorithms, with players as vertices and games as edges."""
