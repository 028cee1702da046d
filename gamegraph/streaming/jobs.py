"""Registry of streaming jobs and their input and output tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gamegraph.sources.tables import read_table, stream_table
from gamegraph.sources.versioned import VersionedTable
from gamegraph.streaming import accounts, landing, reports
from gamegraph.streaming.target import Target


@dataclass(frozen=True)
class StreamJob:
    """A job definition: ``streamed`` lists the streaming inputs, ``fixed`` lists the static lookup
    tables, and ``result`` returns the main table in the job's output directory."""

    run: Callable[..., StreamingQuery]
    result: Callable[[SparkSession, str], VersionedTable]
    streamed: tuple[str, ...]
    fixed: tuple[str, ...] = ()

    @property
    def tables(self) -> tuple[str, ...]:
        """The names of all input tables."""
        return self.streamed + self.fixed

    def start(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        target: Target,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the job, reading each input table from its location in ``paths``."""
        streams = [
            stream_table(spark, paths[t], t, files_per_batch) for t in self.streamed
        ]
        return self.run(
            *streams, *[read_table(spark, paths[t], t) for t in self.fixed], target
        )


LAND_GAMES = StreamJob(landing.land_games, landing.landed_games, ("game_lines",))
FIRST_SEEN = StreamJob(
    landing.announce_players, landing.seen_players, ("games",), ("players",)
)
GROUP_GAMES = StreamJob(landing.unpack_groups, landing.group_games, ("payloads",))
PROGRESS = StreamJob(reports.watch_crawl, reports.crawl_progress, ("payloads",))
RESULTS = StreamJob(reports.track_results, reports.result_shares, ("game_lines",))
OPENINGS = StreamJob(reports.count_openings, reports.daily_openings, ("games",))
COUNTRIES = StreamJob(
    reports.filter_by_country, reports.country_games, ("games",), ("players",)
)
PROFILES = StreamJob(
    accounts.upsert_profiles, accounts.current_accounts, ("profile_updates",)
)
SESSIONS = StreamJob(accounts.track_sessions, accounts.play_sessions, ("games",))
CLOSURES = StreamJob(
    accounts.match_closures, accounts.unfair_losses, ("games", "profile_updates")
)

JOBS = {
    "stream_land_games": LAND_GAMES,
    "stream_first_seen_players": FIRST_SEEN,
    "stream_group_games": GROUP_GAMES,
    "stream_crawl_progress": PROGRESS,
    "stream_result_shares": RESULTS,
    "stream_daily_openings": OPENINGS,
    "stream_games_by_country": COUNTRIES,
    "stream_current_profiles": PROFILES,
    "stream_play_sessions": SESSIONS,
    "stream_losses_to_closed_accounts": CLOSURES,
}
