"""The property graph used by the reports: a directed multigraph with edges from White to Black."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lower, max_by, struct

from gamegraph.functions import games as game
from gamegraph.functions import pgn
from gamegraph.functions.text import last_segment, opening_family
from gamegraph.operators.joins import lookup, salted_lookup
from gamegraph.schemas import GAME_FIELDS


def build_edges(games: DataFrame) -> DataFrame:
    """Build one flattened edge per game row, from White (``src``) to Black (``dst``).

    ``eco`` becomes the opening family and ``final_result`` is parsed from the move text. Columns
    that aren't part of the game record, such as ``game_seq``, pass through.
    """
    return games.select(
        *games.drop(*GAME_FIELDS).columns,
        game.name("white").alias("src"),
        game.result("white").alias("w_result"),
        game.name("black").alias("dst"),
        game.result("black").alias("b_result"),
        opening_family().alias("eco"),
        pgn.final_result().alias("final_result"),
        "pgn",
    )


def build_vertices(profiles: DataFrame, fold_case: bool = False) -> DataFrame:
    """Build one vertex per profile row, with the username as ``id`` and ``country`` as a code.

    Edges use lower-case usernames, so a profile whose username contains upper-case letters matches
    no game unless ``fold_case`` is set.
    """
    vertices = profiles.withColumnRenamed("username", "id")
    if fold_case:
        vertices = vertices.withColumn("id", lower("id"))
    return vertices.withColumn("country", last_segment("country"))


def deduplicate_vertices(vertices: DataFrame, latest_by: str) -> DataFrame:
    """Return the latest row for each id, with that id's input row count as ``profile_rows``."""
    properties = struct(*vertices.drop("id").columns)
    return (
        vertices.dropna(subset="id")
        .groupBy("id")
        .agg(
            max_by(properties, latest_by).alias("latest"),
            count("*").alias("profile_rows"),
        )
        .select("id", "latest.*", "profile_rows")
    )


@dataclass(frozen=True)
class PropertyGraph:
    """A graph of vertices (``id``) and edges (``src``, ``dst``) with arbitrary property columns.

    Parallel edges, self-loops, duplicate ids and dangling edges are all allowed.
    """

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        if "id" not in self.vertices.columns:
            raise ValueError("vertices need a column 'id'")
        if not {"src", "dst"} <= set(self.edges.columns):
            raise ValueError("edges need the columns 'src' and 'dst'")

    @classmethod
    def of(
        cls, games: DataFrame, profiles: DataFrame, fold_case: bool = False
    ) -> PropertyGraph:
        """Build a graph from games and profiles; see `build_edges` and `build_vertices`."""
        return cls(build_vertices(profiles, fold_case), build_edges(games))

    def triplets(self) -> DataFrame:
        """Join each edge ``e`` to all matching source (``w``) and destination (``b``) vertices."""
        vertex_lookups = {
            endpoint: self.vertices.select(
                col("id").alias(endpoint), struct("*").alias(alias)
            )
            for endpoint, alias in (("src", "w"), ("dst", "b"))
        }
        edge = struct(*self.edges.columns).alias("e")
        return salted_lookup(self.edges, **vertex_lookups).select("w", edge, "b")

    def links(self) -> DataFrame:
        """Count ``games`` per (``src``, ``dst``) pair, excluding dangling edges."""
        links = self.edges.groupBy("src", "dst").agg(count("*").alias("games"))
        for endpoint in ("src", "dst"):
            ids = self.vertices.select(col("id").alias(endpoint)).distinct()
            links = lookup(links, ids, endpoint, "left_semi")
        return links

    def in_degrees(self) -> DataFrame:
        """Return the in-degree of each id, which is its number of games as Black."""
        return self.edges.groupBy(col("dst").alias("id")).agg(
            count("*").alias("inDegree")
        )

    def out_degrees(self) -> DataFrame:
        """Return the out-degree of each id, which is its number of games as White."""
        return self.edges.groupBy(col("src").alias("id")).agg(
            count("*").alias("outDegree")
        )
