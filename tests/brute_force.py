"""Brute-force reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations


def normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name.lower())
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    return " ".join(word for word in unaccented.split(" ") if word)


def one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def variant_reason(a: str, b: str) -> str | None:
    """Return the match reason for two normalized names, or None if they do not match."""
    if not a or not b:
        return None
    if a == b:
        return "same"
    if sorted(a.split(" ")) == sorted(b.split(" ")):
        return "reordered"
    return "one_edit" if one_edit_apart(a, b) else None


def source_name(driver: dict) -> str:
    return f"{driver['forename'] or ''} {driver['surname'] or ''}"


def trigram_set(name: str) -> set[str]:
    padded = f" {name.lower().strip(' ')} "
    return {padded[i : i + 3] for i in range(len(padded) - 2)}


def neighbours_of(edges: Iterable[tuple]) -> dict[int, set[int]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


def distances(
    sources: Iterable[int], neighbours: dict[int, set[int]]
) -> dict[int, int]:
    distance_by_node = dict.fromkeys(sources, 0)
    queue = list(distance_by_node)
    for node in queue:
        for neighbour in neighbours[node] - distance_by_node.keys():
            distance_by_node[neighbour] = distance_by_node[node] + 1
            queue.append(neighbour)
    return distance_by_node


def pairs_within_groups(memberships: Iterable[tuple]) -> list[tuple]:
    """Return all pairs of distinct members within each group, given (group, member) rows."""
    groups = defaultdict(set)
    for group, member in memberships:
        groups[group].add(member)
    return [pair for members in groups.values() for pair in combinations(members, 2)]


def strength_ratings(entries: Iterable[tuple], iterations: int) -> list[tuple]:
    """Return Bradley-Terry (member, comparisons, wins, rating) from (group, member, position) rows."""
    best_positions = {}
    for group, member, position in entries:
        if position is not None:
            best_positions[group, member] = min(
                position, best_positions.get((group, member), position)
            )
    ranked_entries = (
        (group, (position, member))
        for (group, member), position in best_positions.items()
    )
    comparisons = [
        (min(a, b)[1], max(a, b)[1])
        for a, b in pairs_within_groups(ranked_entries)
        if a[0] != b[0]
    ]
    comparison_counts = Counter(member for pair in comparisons for member in pair)
    wins = Counter(winner for winner, _ in comparisons)
    ratings = dict.fromkeys(comparison_counts, 1.0)
    for _ in range(iterations):
        denominators = Counter()
        for a, b in comparisons:
            denominators.update(dict.fromkeys((a, b), 1 / (ratings[a] + ratings[b])))
        ratings = {
            m: (wins[m] + 1) / (2 / (r + 1) + denominators[m])
            for m, r in ratings.items()
        }
    return [
        (member, comparison_counts[member], wins[member], ratings[member])
        for member in comparison_counts
    ]
