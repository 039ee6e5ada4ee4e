"""The recommender end to end: item neighbours, user recommendations, and the model.

Everything here composes lazy DataFrames. Building a plan starts no Spark job
and passes no rows through the driver; Catalyst and adaptive execution choose
the join strategies when an action runs.

Shuffle layout, as ``explain()`` shows it:

* gates: two aggregations, combined map side (a hot user or item costs one
  row per map task);
* working set and seed split: one join of the raw rows with the user gate
  feeds both; the working set adds a semi join on the item gate, the seed
  split a window per user (bounded by ``max_user_prefs`` rows); both joins
  spread the hottest users and items over several tasks (``skew``);
* pairs: one shuffle of the working set on ``(user_id, pair_bucket)``; the
  per-user distinct runs inside those partitions; one aggregation on
  ``(item_a, item_b)``, dealt to as many tasks as the pairs need; the norms (one row per item) join
  the working set before it is paired, because pairs are many more;
* neighbours: one shuffle on ``item_id`` with a partial top-k before it; the
  normalising window reuses it;
* recommendations: anti join on ``(user_id, item_id)``, neighbour join on the
  source item, join with the lists of seeds on the user; the distinct and the
  score sum reuse that last partitioning; one shuffle on ``user_id`` with a
  partial top-k before it, which leaves little to shuffle as a user's candidates are together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators import prepare, scoring, similarity, skew
from corate.params import DEFAULTS, Params, validate
from corate.storage import checkpointed


@dataclass(frozen=True)
class Prepared:
    """Intermediates shared by the two outputs."""

    users: DataFrame
    """Eligible users: ``(user_id, n_prefs, n_rows, n_nonzero)``."""
    items: DataFrame
    """Eligible items: ``(item_id, n_rows)``."""
    rows: DataFrame
    """The working set: ``(user_id, item_id, score, user_rows, user_nonzero_rows)``."""
    history: DataFrame
    """Seed/overflow split: ``(user_id, item_id, score, is_seed)``."""
    hot_items: DataFrame
    """The most-rated items and their salt counts (see ``corate.operators.skew``)."""
    once: bool = False
    """Whether the rows are kept, so that a job may count them before they are paired."""


def prepare_interactions(interactions: DataFrame, params: Params = DEFAULTS, once: bool = False) -> Prepared:
    """Run both gates once on the raw rows and derive the working set and seed split.

    A plan reads the rows of eligible users several times: for norms, both sides of the pairs, sources and seeds. With
    ``once`` they are computed now and kept in the checkpoint folder, so the join with the user gate isn't repeated,
    and the pairs that they will make are counted, so that a task gets no more of them than fit into its memory.
    """
    validate(params)
    per_user = prepare.user_counts(interactions)
    per_item = prepare.item_counts(interactions)
    users = prepare.activity_gate(per_user, params.min_user_prefs, params.max_user_prefs)
    items = per_item.where(F.col("n_rows") >= params.min_item_rows)
    hot_users = skew.hot_keys(per_user, "user_id", "n_rows", params.hot_key_rows, params.max_hot_keys)
    hot_items = skew.hot_keys(per_item, "item_id", "n_rows", params.hot_key_rows, params.max_hot_keys)
    user_rows = prepare.rows_of_users(interactions, users, hot_users)
    if once:
        user_rows = checkpointed(user_rows)
    rows = user_rows
    if params.min_item_rows > 1:  # Every rated item has at least one row, so a gate of one needs no join.
        rows = prepare.eligible_rows_sized(user_rows, items, hot_items)
        rows = checkpointed(rows) if once else rows
    history = prepare.rank_seed_items(
        prepare.positive_rows_of_users(user_rows), params.max_seed_items
    )
    return Prepared(users=users, items=items, rows=rows, history=history, hot_items=hot_items, once=once)


def pair_products(prepared: Prepared, params: Params = DEFAULTS, norms: DataFrame | None = None) -> DataFrame:
    """Distinct ``(user_id, item_a, item_b, product)`` of all co-rated pairs that can reach the floor.

    With a positive similarity floor, zero rows are left out of the pairing:
    they only add zero products, and a pair made of zero products alone has
    cosine zero, below the floor. They still count in the gates and the norms.
    Repeated rows give equal products, which count once, so they are merged
    before they are paired; an account that repeats itself stays small.
    With the items' ``norms`` the pairs carry what their cosine needs.
    """
    return _products_and_tasks(prepared, params, norms)[0]


def _products_and_tasks(prepared: Prepared, params: Params, norms: DataFrame | None) -> tuple[DataFrame, int | None]:
    """``pair_products`` and the number of tasks that they need (see ``similarity.pairing_tasks``)."""
    rows = prepared.rows.select("user_id", "item_id", "score", "user_rows")
    if params.min_similarity > 0:
        # Size the pair buckets by the rows that are actually paired.
        rows = prepare.nonzero_rows_of_users(prepared.rows).select(
            "user_id", "item_id", "score", F.col("user_nonzero_rows").alias("user_rows")
        )
    tasks = similarity.pairing_tasks(rows) if prepared.once else None
    rows = rows.distinct()
    if norms is not None:
        rows = similarity.with_norms(rows, norms, prepared.hot_items)
    return similarity.distinct_pair_products(similarity.co_rated_pairs(rows, params.pair_chunk_rows, tasks)), tasks


def dots_of_pairs(wanted: DataFrame, prepared: Prepared) -> DataFrame:
    """``(item_a, item_b, dot)`` for those of the few pairs ``wanted(item_a, item_b)`` that one user has both items of.

    Rows with a score of zero add nothing to a dot product, so only the others
    are paired. A pair left over has the dot product zero if any user has both.
    """
    products = pair_products(prepared).join(wanted, ["item_a", "item_b"], "left_semi")
    dots = checkpointed(similarity.pair_dot_products(products))
    left = wanted.join(dots, ["item_a", "item_b"], "left_anti")
    users = left.join(prepared.rows.select("user_id", F.col("item_id").alias("item_a")), "item_a")
    both = users.join(prepared.rows.select("user_id", F.col("item_id").alias("item_b")), ["user_id", "item_b"], "left_semi")
    return dots.unionByName(both.select("item_a", "item_b").distinct().withColumn("dot", F.lit(0.0)))


def passing_pairs(prepared: Prepared, params: Params = DEFAULTS) -> DataFrame:
    """``(item_a, item_b, cosine)`` for the co-rated pairs whose cosine reaches the floor."""
    products, tasks = _products_and_tasks(prepared, params, similarity.item_squared_norms(prepared.rows))
    cosines = similarity.pair_cosine(similarity.pair_dot_products(products, tasks))
    return similarity.threshold_pairs(cosines, params.min_similarity)


def neighbors_of_pairs(pairs: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Item neighbours from the pairs that passed the floor."""
    edges = similarity.symmetrize_pairs(pairs)
    return similarity.normalize_neighbors(similarity.top_neighbors(edges, params.max_neighbors))


def neighbors_from(prepared: Prepared, params: Params = DEFAULTS) -> DataFrame:
    """Item neighbours from prepared intermediates."""
    return neighbors_of_pairs(passing_pairs(prepared, params), params)


def item_neighbors(interactions: DataFrame, params: Params = DEFAULTS, once: bool = False) -> DataFrame:
    """``neighbors(item_id, neighbor_id, cosine, similarity, rank)``.

    For every item, the ``max_neighbors`` partners with the highest cosine
    (at least ``min_similarity``), ties to the smaller id, with similarity
    scaled so that the best neighbour is 1.0. Items without partners are absent.
    ``once`` is that of ``prepare_interactions``; large inputs need it.
    """
    return neighbors_from(prepare_interactions(interactions, params, once), params)


def busy_users(prepared: Prepared, params: Params = DEFAULTS) -> DataFrame:
    """The users whose candidates are too many for one task, and the number of tasks for each."""
    most = max(1, scoring.CANDIDATES_PER_TASK // params.max_neighbors)
    counts = prepared.rows.where(F.col("user_rows") > most).select("user_id", "user_rows").distinct()
    return skew.hot_keys(counts, "user_id", "user_rows", most, params.max_hot_keys)


def contributions_from(
    prepared: Prepared, neighbors: DataFrame, params: Params = DEFAULTS
) -> DataFrame:
    """Distinct contributions ``(user_id, source_id, item_id, contribution)``.

    Source rows are first reduced to distinct ``(user, item, score)`` (or
    ``(user, item)`` for implicit feedback): contributions are a function of
    those, so the distinct contributions are unchanged, and the reduction runs
    inside the partitions of the overflow anti join.
    """
    sources = scoring.drop_overflow_sources(
        prepared.rows.select("user_id", "item_id", "score"), prepared.history
    )
    if params.boolean_data:
        sources = sources.dropDuplicates(["user_id", "item_id"])
    else:
        sources = sources.dropDuplicates(["user_id", "item_id", "score"])
    candidates = scoring.drop_seen_candidates(
        scoring.expand_candidates(sources, neighbors, prepared.hot_items),
        prepared.history,
        scoring.candidate_tasks(prepared.rows, params.max_neighbors) if prepared.once else None,
        busy_users(prepared, params),
    )
    if params.boolean_data:
        contributions = scoring.boolean_contributions(candidates)
    else:
        contributions = scoring.weighted_contributions(candidates)
    return scoring.distinct_contributions(contributions)


def recommendations_from(
    prepared: Prepared, neighbors: DataFrame, params: Params = DEFAULTS
) -> DataFrame:
    """User recommendations from prepared intermediates and a neighbour table."""
    scores = scoring.candidate_scores(contributions_from(prepared, neighbors, params))
    return scoring.top_recommendations(scores, params.num_recommendations)


def recommend(
    interactions: DataFrame, neighbors: DataFrame, params: Params = DEFAULTS, once: bool = False
) -> DataFrame:
    """``recommendations(user_id, item_id, score, rank)``.

    Scores sum neighbour similarities of a user's source items, weighted by
    the user's score unless ``boolean_data``. A user's best-rated
    ``max_seed_items`` items are never recommended; later positive items are
    not used as sources. Users without candidates are absent.
    ``once`` is that of ``prepare_interactions``; large inputs need it.
    """
    return recommendations_from(prepare_interactions(interactions, params, once), neighbors, params)


def tagged(neighbors: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Both outputs as one table ``(kind, key, id, value, rank)``."""
    nb = neighbors.select(
        F.lit("neighbor").alias("kind"),
        F.col("item_id").alias("key"),
        F.col("neighbor_id").alias("id"),
        F.col("similarity").alias("value"),
        "rank",
    )
    rec = recommendations.select(
        F.lit("recommendation").alias("kind"),
        F.col("user_id").alias("key"),
        F.col("item_id").alias("id"),
        F.col("score").alias("value"),
        "rank",
    )
    return nb.unionByName(rec)


class Model:
    """Both outputs of one fit, sharing their intermediates.

    The working set, the seed split and the neighbour table are persisted
    (memory, spilling to disk), so running both outputs computes each once.
    A lost cached block is recomputed from its lineage.
    """

    def __init__(self, interactions: DataFrame, params: Params = DEFAULTS) -> None:
        validate(params)
        self.params = params
        prepared = prepare_interactions(interactions, params)
        self._cached = [prepared.rows.persist(), prepared.history.persist()]
        self.prepared = Prepared(
            prepared.users, prepared.items, self._cached[0], self._cached[1], prepared.hot_items
        )
        self.item_neighbors = neighbors_from(self.prepared, params).persist()
        self._cached.append(self.item_neighbors)
        self.recommendations = recommendations_from(self.prepared, self.item_neighbors, params)

    def recommendations_for(self, neighbors: DataFrame) -> DataFrame:
        """Recommendations from this fit's working set and a given neighbour table."""
        return recommendations_from(self.prepared, neighbors, self.params)

    def tagged(self) -> DataFrame:
        """Both outputs as one table ``(kind, key, id, value, rank)``."""
        return tagged(self.item_neighbors, self.recommendations)

    def unpersist(self) -> None:
        for df in self._cached:
            df.unpersist()


def fit(interactions: DataFrame, params: Params = DEFAULTS) -> Model:
    """Fit the recommender: validate ``params`` first, then build both outputs lazily."""
    return Model(interactions, params)
