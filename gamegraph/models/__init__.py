"""Models trained on the games: strengths, results, openings, styles, fair play, embeddings."""

from datetime import datetime, timezone

# Default train/test cutoff: models evaluated on later games train on those that ended before it.
TRAINING_END = datetime(2024, 7, 1, tzinfo=timezone.utc)
