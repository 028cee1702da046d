"""Brute-force reference implementations that operate on in-memory game rows."""

import re
from collections import Counter, defaultdict, deque

import numpy as np


def side(row, colour):
    """Return the lowercased username and the result for the given colour."""
    player = row[colour] or {}
    username = player.get("username")
    return (None if username is None else username.lower()), player.get("result")


def players_of(row):
    """Return the non-null usernames in a game. Self-play returns the same name twice."""
    return [
        name for name, _ in (side(row, "white"), side(row, "black")) if name is not None
    ]


def names(rows):
    return {name for row in rows for name in players_of(row)}


def family(row):
    """Return the opening family, or None if it is missing or empty."""
    return re.split("[0-9]", (row["eco"] or "").split("/")[-1])[0] or None


def get_pgn_tag(row, tag):
    prefix = f'[{tag} "'
    lines = (row["pgn"] or "").replace("\r\n", "\n").split("\n")
    suffixes = (line[len(prefix) :] for line in lines if line.startswith(prefix))
    return next((suffix[:-2] for suffix in suffixes if suffix.endswith('"]')), None)


def recorded_ratings(row):
    values = (get_pgn_tag(row, tag) or "" for tag in ("WhiteElo", "BlackElo"))
    return [int(value) for value in values if re.fullmatch("[0-9]{1,4}", value)]


def plies(row):
    movetext = ("\n" + (row["pgn"] or "").replace("\r\n", "\n")).partition("\n\n")[2]
    cleaned_chars, in_comment = [], False
    for char in movetext:
        in_comment |= char == "{"
        cleaned_chars.append(" " if in_comment or char in "\t\r\n" else char)
        in_comment &= char != "}"
    tokens = "".join(cleaned_chars).split(" ")
    return [token for token in tokens if token[:1].isascii() and token[:1].isalpha()]


def pairings(rows):
    """Return the (white, black) usernames for each game between two distinct players."""
    pairs = [(side(row, "white")[0], side(row, "black")[0]) for row in rows]
    return [pair for pair in pairs if None not in pair and pair[0] != pair[1]]


def opponents(rows):
    adjacency = defaultdict(set)
    for white, black in pairings(rows):
        adjacency[white].add(black)
        adjacency[black].add(white)
    return dict(adjacency)


def drop_duplicate_games(rows):
    first_by_key = {}
    for row in sorted(rows, key=lambda row: row["game_seq"]):
        sides = [
            (row[c] or {}).get(f)
            for c in ("white", "black")
            for f in ("username", "result")
        ]
        first_by_key.setdefault((*sides, row["pgn"]), row)
    return list(first_by_key.values())


def scored_games(rows):
    """Yield (white, black, White's points, row) for each scored game."""
    for row in rows:
        (white, white_result), (black, black_result) = side(row, "white"), side(
            row, "black"
        )
        if None in (white, black, white_result, black_result) or white == black:
            continue
        if (white_result, black_result) != ("win", "win"):
            points = (
                1.0 if white_result == "win" else 0.0 if black_result == "win" else 0.5
            )
            yield white, black, points, row


def wins(rows):
    """Return (winner, loser) for each decisive game."""
    return [
        (w, b) if points else (b, w)
        for w, b, points, _ in scored_games(rows)
        if points != 0.5
    ]


def successors(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def bfs_distances(adjacency, source):
    """Return the hop count from the source to each reachable node, nearest first."""
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def components(rows):
    adjacency = opponents(rows)
    reachable = {name: bfs_distances(adjacency, name) for name in names(rows)}
    return [
        (name, min(component), len(component)) for name, component in reachable.items()
    ]


def strong_components(rows):
    win_graph = successors(wins(rows))
    reachable = {
        name: bfs_distances(win_graph, name)
        for pair in set(wins(rows))
        for name in pair
    }
    sccs = {u: [v for v in reachable[u] if u in reachable[v]] for u in reachable}
    return [(name, min(component), len(component)) for name, component in sccs.items()]


def wins_to_title(rows, titled_players):
    win_graph = successors(wins(rows))
    for name in names(rows):
        targets = [
            (hops, other) for other, hops in bfs_distances(win_graph, name).items()
        ]
        yield name, *min(
            (t for t in targets if t[1] in titled_players), default=(None, None)
        )


def communities(rows, steps):
    labels = {name: name for name in opponents(rows)}
    for _ in range(steps):
        votes = defaultdict(Counter)
        for white, black in pairings(rows):
            votes[white][labels[black]] += 1
            votes[black][labels[white]] += 1
        labels = {
            name: min(tally, key=lambda x: (-tally[x], x))
            for name, tally in votes.items()
        }
    sizes = Counter(labels.values())
    return [(name, label, sizes[label]) for name, label in labels.items()]


def core_numbers(rows):
    adjacency, core = opponents(rows), 0
    remaining = {name: set(neighbours) for name, neighbours in adjacency.items()}
    while remaining:
        name = min(remaining, key=lambda name: len(remaining[name]))
        core = max(core, len(remaining[name]))
        for neighbour in remaining.pop(name):
            remaining[neighbour].remove(name)
        yield name, len(adjacency[name]), core


def suggestions(rows, top_k, max_degree):
    adjacency = opponents(rows)
    for name, neighbours in adjacency.items():
        eligible = {v for v in neighbours if len(adjacency[v]) <= max_degree}
        n_common = {
            v: len(eligible & adjacency[v])
            for v in adjacency.keys() - neighbours - {name}
        }
        ranked = sorted((-count, v) for v, count in n_common.items() if count)[:top_k]
        yield from (
            (name, rank, v, -neg_count) for rank, (neg_count, v) in enumerate(ranked, 1)
        )


def prestige(rows):
    win_edges = wins(rows)
    n_wins = Counter(w for w, _ in win_edges)
    n_losses = Counter(loser for _, loser in win_edges)
    index = {name: i for i, name in enumerate(n_wins | n_losses)}
    transition = np.zeros((len(index), len(index)))
    for winner, loser in win_edges:
        transition[index[winner], index[loser]] += 1 / n_losses[loser]
    for name in index.keys() - n_losses.keys():
        transition[:, index[name]] = 1 / len(index)
    pagerank = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition, np.full(len(index), 0.15)
    )
    return [
        (name, n_wins[name], n_losses[name], float(pagerank[i]))
        for name, i in index.items()
    ]


def betweenness(rows):
    graph = opponents(rows)
    centrality = dict.fromkeys(graph, 0.0)
    for source in graph:
        dist = bfs_distances(graph, source)
        predecessors = {
            v: [u for u in graph[v] if dist[u] == dist[v] - 1] for v in dist
        }
        path_counts, dependency = {}, dict.fromkeys(dist, 0.0)
        for v in dist:
            path_counts[v] = sum(path_counts[u] for u in predecessors[v]) or 1
        for v in reversed(list(dist)[1:]):
            centrality[v] += dependency[v]
            for u in predecessors[v]:
                dependency[u] += path_counts[u] / path_counts[v] * (1 + dependency[v])
    return {
        v: raw / ((len(graph) - 1) * (len(graph) - 2) or 1)
        for v, raw in centrality.items()
    }


def monthly_elo(rows):
    results_by_month = defaultdict(list)
    for white, black, points, row in scored_games(drop_duplicate_games(rows)):
        if row["ended_at"]:
            month = row["ended_at"].year, row["ended_at"].month
            results_by_month[month] += [
                (white, black, points),
                (black, white, 1 - points),
            ]
    rating = defaultdict(lambda: 1500.0)
    peak = defaultdict(lambda: 1500.0)
    n_games = Counter()
    for month in sorted(results_by_month):
        residuals = defaultdict(list)
        for name, other, points in results_by_month[month]:
            residuals[name].append(
                points - 1 / (1 + 10 ** ((rating[other] - rating[name]) / 400))
            )
        for name, player_residuals in residuals.items():
            rating[name] += min(20, 700 / len(player_residuals)) * sum(player_residuals)
            peak[name] = max(peak[name], rating[name])
            n_games[name] += len(player_residuals)
    return [(name, count, rating[name], peak[name]) for name, count in n_games.items()]


def strengths(rows):
    """Fit Bradley-Terry ratings using Newton's method on the L2-penalised log-likelihood."""
    games = list(scored_games(drop_duplicate_games(rows)))
    index = {
        name: i for i, name in enumerate({name for game in games for name in game[:2]})
    }
    design = np.zeros((len(games), len(index)))
    points = np.array([game[2] for game in games])
    for i, (white, black, _, _) in enumerate(games):
        design[i, index[white]], design[i, index[black]] = 1, -1
    strength = np.zeros(len(index))
    for _ in range(12):
        p = 1 / (1 + np.exp(-design @ strength))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(len(index))
        strength += np.linalg.solve(hessian, design.T @ (points - p) - strength)
    n_games = np.abs(design).sum(axis=0)
    scores = n_games / 2 + design.T @ (points - 0.5)
    ratings = 1500 + 400 * strength / np.log(10)
    return [
        (n, int(n_games[i]), float(scores[i]), float(ratings[i]))
        for n, i in index.items()
    ]
