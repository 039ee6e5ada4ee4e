"""Parameters of the item-to-item recommender.

The defaults are those of the original batch job: lists of 100 recommendations,
30 neighbours per item, 30 seed items per user, users with 2 to 500 positive
ratings, every item, and a cosine floor of 0.4.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Params:
    """Knobs of ``item_neighbors`` and ``recommend``.

    Semantic parameters change results; ``pair_chunk_rows``, ``hot_key_rows``
    and ``max_hot_keys`` only change how the work is spread over tasks.
    """

    num_recommendations: int = 100
    """Length of each user's recommendation list."""
    boolean_data: bool = False
    """Score with the neighbour similarity alone, ignoring the rating value."""
    min_item_rows: int = 1
    """Items need at least this many rows (any score, any user)."""
    max_user_prefs: int = 500
    """Users with more positive rows than this are dropped (inclusive bound)."""
    min_user_prefs: int = 2
    """Users with fewer positive rows than this are dropped (inclusive bound)."""
    max_neighbors: int = 30
    """Neighbours kept per item."""
    max_seed_items: int = 30
    """A user's best-rated items that drive scoring and are never recommended."""
    min_similarity: float = 0.4
    """Floor on the raw cosine, inclusive, compared as a 64-bit double."""
    pair_chunk_rows: int = 1024
    """Rows of one user handled per task when pairing that user's items.

    A user with ``n`` rows is split into ``ceil(n / pair_chunk_rows)`` buckets,
    so a very active account is paired by many tasks instead of one.
    """

    hot_key_rows: int = 1_000_000
    """Users or items with more rows than this are spread over several tasks in joins."""
    max_hot_keys: int = 10_000
    """Keys are spread only if they hold more than one in this many of all rows (the list is broadcast)."""

    def __post_init__(self) -> None:
        validate(self)

    def with_(self, **changes) -> "Params":
        """A copy with some fields replaced (validated again)."""
        return replace(self, **changes)


def validate(p: Params) -> Params:
    """Reject parameters that have no meaningful result; return them otherwise."""
    for name in (
        "num_recommendations",
        "max_neighbors",
        "max_seed_items",
        "pair_chunk_rows",
        "hot_key_rows",
        "max_hot_keys",
    ):
        value = getattr(p, name)
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be an integer of at least 1, got {value!r}")
    for name in ("min_item_rows", "min_user_prefs", "max_user_prefs"):
        value = getattr(p, name)
        if isinstance(value, bool) or not isinstance(value, int) or value < 0:
            raise ValueError(f"{name} must be a non-negative integer, got {value!r}")
    if p.min_user_prefs > p.max_user_prefs:
        raise ValueError(
            f"min_user_prefs ({p.min_user_prefs}) exceeds max_user_prefs ({p.max_user_prefs})"
        )
    if not isinstance(p.boolean_data, bool):
        raise ValueError(f"boolean_data must be a bool, got {p.boolean_data!r}")
    sim = p.min_similarity
    if isinstance(sim, bool) or not isinstance(sim, (int, float)) or sim != sim:
        raise ValueError(f"min_similarity must be a number, got {sim!r}")
    return p


DEFAULTS = Params()

STRICT_GATES = Params(
    min_user_prefs=10,
    max_user_prefs=45,
    min_item_rows=20,
    min_similarity=0.1,
    max_neighbors=10,
    max_seed_items=15,
    num_recommendations=10,
)
"""Gates that bite on real data: light and heavy users, rare items, short lists."""
