"""Position statistics from replayed games: transpositions, novelties and endgames."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    greatest,
    length,
    lit,
    md5,
    min_by,
    posexplode,
    repeat,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
)

from gamegraph.analytics.lines import move_prefix
from gamegraph.analytics.replay import move_at, normalized_moves, replay_games
from gamegraph.functions import games as game
from gamegraph.operators.games import drop_duplicate_games
from gamegraph.operators.joins import lookup, salted_lookup
from gamegraph.plans.scratch import materialize, save_with_metrics, output_path
from gamegraph.sources.tables import write_table

log = logging.getLogger(__name__)

# Non-pawn pieces, in the order they appear in an endgame's material signature.
_PIECES = "KQRBN"


def transpositions(games: DataFrame, output: str | None = None) -> DataFrame:
    """Find positions that distinct games reach by more than one move order.

    Each row has the number of ``move_orders``, the times ``reached``, the minimum ply count
    (``min_depth``), and the most played move order as ``main_line``, with ties going to the earliest.
    Move orders are shuffled as hashes; only main lines are resolved to text, by joining to a game.

    Games are truncated at their first illegal move. Their count is logged, and they are written to
    ``stopped_replays`` under ``output``, with the offending ``ply``, ``move`` and ``plies_left``.
    """
    distinct_games = materialize(
        drop_duplicate_games(games.dropna(subset="pgn"), normalized_moves())
    )
    first_game = F.min("game_seq").alias("game_seq")
    replays = replay_games(
        distinct_games.groupBy("moves").agg(count("*").alias("games"), first_game)
    )
    _report_stopped_replays(
        distinct_games,
        replays,
        output_path(games.sparkSession, output, "stopped_replays"),
    )

    steps = replays.select(
        "games", "game_seq", posexplode("steps").alias("offset", "step")
    )
    move_orders = steps.groupBy(
        "step.position", (col("offset") + 1).alias("ply"), "step.route"
    ).agg(F.sum("games").alias("games"), first_game)
    main_line = F.min(struct(-col("games"), "game_seq", "ply", "games"))
    positions = move_orders.groupBy("position").agg(
        count("*").alias("move_orders"),
        F.sum("games").alias("reached"),
        F.min("ply").alias("min_depth"),
        main_line.alias("main"),
    )
    transposed = positions.filter("move_orders > 1").withColumn(
        "game_seq", col("main.game_seq")
    )
    return transposed.join(distinct_games, "game_seq").select(
        *positions.drop("main").columns,
        move_prefix(col("main.ply")).alias("main_line"),
        col("main.games").alias("main_line_games"),
    )


def novelties(games: DataFrame) -> DataFrame:
    """Find each dated row's first ``ply`` that reaches a ``position`` not seen in any earlier row.

    Also returns the row's ``source`` and ``game_seq``, the ``move``, the mover's ``name``, and the
    number of ``later_games`` that reach the position. Rows are ordered by ``ended_at``, and ties
    don't affect each other. Among rows with identical moves only the earliest can have a novelty,
    so positions are exploded once per distinct move text and shuffled as hashes.
    """
    name_cols = (game.name(side).alias(side) for side in game.SIDES)
    dated_games = games.dropna(subset="ended_at").select(
        "source", "game_seq", "ended_at", *name_cols, normalized_moves()
    )
    total_length = F.sum(length("moves"))
    dated_games, metrics = save_with_metrics(
        materialize, dated_games.withColumn("text", _digest("moves")), size=total_length
    )
    with_counts = dated_games.withColumns({"rows": lit(1), "first_rows": lit(1)})
    replays = replay_games(
        _aggregate_earliest(with_counts, "moves").withColumn("text", _digest("moves")),
        size=metrics["size"] or 0,
        positions=col("steps.position"),
        places=transform(array_distinct("steps.position"), _digest),
    )

    position_hashes = posexplode("places").alias("nth", "place")
    occurrences = replays.select(
        "text", "ended_at", "rows", "first_rows", position_hashes
    )
    later_games = (col("rows") - col("first_rows")).alias("later_games")
    first_seen = _aggregate_earliest(occurrences, "place").select(
        "place", "ended_at", later_games
    )
    novel_positions = lookup(occurrences, first_seen, ["place", "ended_at"])
    first_novelties = novel_positions.groupBy("text").agg(
        F.min(struct("nth", "later_games")).alias("first")
    )

    position = array_distinct("positions")[col("first.nth")]
    ply = array_position("positions", col("position")).cast("int")
    with_novelty = (
        replays.join(first_novelties, "text")
        .withColumn("position", position)
        .withColumn("ply", ply)
    )
    novelty_cols = (
        "ply",
        move_at(col("ply")).alias("move"),
        "position",
        "first.later_games",
    )
    mover = (
        when(col("ply") % 2 == 1, col("white")).otherwise(col("black")).alias("name")
    )
    return lookup(
        dated_games,
        with_novelty.select("text", "ended_at", *novelty_cols),
        ["text", "ended_at"],
    ).select("source", "game_seq", "ply", "move", "position", mover, "later_games")


def endgames(games: DataFrame, max_pieces: int = 3) -> DataFrame:
    """Return distinct game counts, wins and the mean first ply for each endgame type.

    In an endgame neither side has more than ``max_pieces`` non-pawn pieces, king included. Its type
    is the material signature: ``white_pieces``, ``black_pieces`` and White's ``pawn_lead``.
    """
    win_flags = {f"{side}_wins": game.won(side) for side in game.SIDES}
    distinct_games = (
        games.withColumns(win_flags)
        .select(game.fingerprint(), normalized_moves(), *win_flags)
        .distinct()
    )
    totals = count("*").alias("games"), *(
        count_if(name).alias(name) for name in win_flags
    )
    replays = replay_games(distinct_games.groupBy("moves").agg(*totals))

    # After the first ply, only captures and promotions change the material.
    plies = arrays_zip(col("steps.position"), split("moves", " ").alias("move"))
    indexed_plies = posexplode(plies).alias("offset", "step")
    steps = replays.select(
        _digest("moves").alias("text"), "games", *win_flags, indexed_plies
    )
    material_changes = steps.filter(
        (col("offset") == 0) | col("step.move").rlike("[x=]")
    )
    placement = substring_index("step.position", " ", 1)

    def count_pieces(symbol: str) -> Column:
        return length(placement) - length(replace(placement, lit(symbol)))

    material_cols = {
        "white_pieces": concat(*(repeat(lit(p), count_pieces(p)) for p in _PIECES)),
        "black_pieces": concat(
            *(repeat(lit(p), count_pieces(p.lower())) for p in _PIECES)
        ),
        "pawn_lead": count_pieces("P") - count_pieces("p"),
    }
    larger_piece_count = greatest(length("white_pieces"), length("black_pieces"))
    endgame_steps = material_changes.withColumns(material_cols).filter(
        larger_piece_count <= max_pieces
    )
    first_plies = endgame_steps.groupBy(
        *material_cols, "text", "games", *win_flags
    ).agg((F.min("offset") + 1).alias("ply"))
    mean_ply = F.sum(col("ply") * col("games")) / F.sum("games")
    sums = [F.sum(name).alias(name) for name in ("games", *win_flags)]
    return first_plies.groupBy(*material_cols).agg(
        *sums, mean_ply.alias("mean_first_ply")
    )


def _report_stopped_replays(games: DataFrame, replays: DataFrame, path: str) -> None:
    ply = size("steps") + 1
    plies_left = (size(split("moves", " ")) - size("steps")).alias("plies_left")
    illegal_moves = replays.select(
        "moves", ply.alias("ply"), move_at(ply).alias("move"), plies_left
    ).dropna()
    stopped_games = salted_lookup(games, moves=illegal_moves).drop("moves")
    metric_exprs = {"games": count("*"), "plies": F.sum("plies_left")}
    _, metrics = save_with_metrics(
        partial(write_table, path=path), stopped_games, **metric_exprs
    )
    if metrics["games"]:
        message = "%s games stop at an illegal move, which leaves out %s plies; they are in %s"
        log.warning(message, metrics["games"], metrics["plies"], path)


def _aggregate_earliest(counts: DataFrame, key: str) -> DataFrame:
    """Return each key's earliest ``ended_at``, its ``first_rows`` sum then, and total ``rows``."""
    sums = [F.sum(name).alias(name) for name in ("rows", "first_rows")]
    per_timestamp = counts.groupBy(key, "ended_at").agg(*sums)
    earliest_count = min_by("first_rows", "ended_at").alias("first_rows")
    return per_timestamp.groupBy(key).agg(
        F.min("ended_at").alias("ended_at"), sums[0], earliest_count
    )


def _digest(text: Column | str) -> Column:
    return unhex(md5(text))
