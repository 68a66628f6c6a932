"""Brute-force connected components using pairwise comparison."""

from collections.abc import Callable
from itertools import combinations


def find_connected_components(ids: list, items: list, is_linked: Callable) -> list:
    """Return the minimum id in each item's connected component, or None if all its ids are null."""
    components = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if components[i] != components[j] and is_linked(items[i], items[j]):
            components = [
                components[i] if label == components[j] else label
                for label in components
            ]
    labelled_ids = [
        (label, doc_id) for label, doc_id in zip(components, ids) if doc_id is not None
    ]
    min_id_by_component = dict(sorted(labelled_ids, reverse=True))
    return [min_id_by_component.get(label) for label in components]
