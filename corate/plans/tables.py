"""Jobs over a folder of Parquet tables, one function per published result.

Each function takes ``(spark, tables_dir)``, reads ``<tables_dir>/<name>.parquet``
and returns a lazy DataFrame with a fixed schema. The ratings-based jobs read
``ratings`` through the lenient ingest (rows with a null id or a non-finite
score skipped), except ``interactions_from_ratings_query``, which fails on them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.operators import prepare, scoring, similarity
from corate.operators.nesting import to_ranked_lists
from corate.operators.topk import merge_top_k, top_k_per_group
from corate.params import DEFAULTS, STRICT_GATES, Params
from corate.plans import recommender, serving
from corate.plans.evaluation import evaluate
from corate.session import sized_session
from corate.sources import (
    as_interactions,
    format_ranked_lists,
    parse_rating_lines,
    rejected_rating_lines,
)
from corate.storage import checkpointed, delete_folder, shared_folder
from corate.streaming.neighbors import refresh_item_neighbors
from corate.streaming.refresh import refresh_recommendations

PAIR_COLUMNS = ["user_id", "item_a", "item_b", "product"]
CANDIDATE_COLUMNS = ["user_id", "source_id", "item_id", "similarity", "score"]
SHARD_TOP_K = 5
LAST_FIT = "2026-06-01 00:00:00 UTC"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- ingest


def ratings_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings table as triples, skipping rows with a null id or non-finite score."""
    return as_interactions(read_table(spark, tables_dir, "ratings"), on_invalid="drop")


def interactions_from_ratings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict ingest of ratings: fails the job on a null id or a null or non-finite score."""
    return as_interactions(read_table(spark, tables_dir, "ratings"), on_invalid="fail")


def interactions_from_ratings_lenient_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient ingest of ratings: unusable rows skipped, everything else kept as is."""
    return ratings_interactions(spark, tables_dir)


def read_rating_lines_lenient_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows from the rating text lines, malformed lines skipped."""
    return parse_rating_lines(read_table(spark, tables_dir, "rating_lines"), on_invalid="drop")


def read_rating_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows from the rating text lines; the job fails on the first malformed line."""
    return parse_rating_lines(read_table(spark, tables_dir, "rating_lines"), on_invalid="fail")


def rejected_rating_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed rating line with the first rule it breaks."""
    return rejected_rating_lines(read_table(spark, tables_dir, "rating_lines"))


# ---------------------------------------------------------------- gates and views


def _sized(spark: SparkSession, tables_dir: str) -> SparkSession:
    """A session with enough shuffle partitions for the ratings."""
    return sized_session(spark, read_table(spark, tables_dir, "ratings"))


def _prepared(spark: SparkSession, tables_dir: str, params: Params = DEFAULTS, once: bool = True) -> recommender.Prepared:
    return recommender.prepare_interactions(ratings_interactions(_sized(spark, tables_dir), tables_dir), params, once)


def positive_interactions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with a score above zero."""
    return prepare.positive_interactions(ratings_interactions(spark, tables_dir))


def eligible_users_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with 2 to 500 positive ratings and their count."""
    return prepare.eligible_users(
        ratings_interactions(spark, tables_dir), DEFAULTS.min_user_prefs, DEFAULTS.max_user_prefs
    )


def eligible_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with at least one rating of any sign, and their row count."""
    return prepare.eligible_items(ratings_interactions(spark, tables_dir), DEFAULTS.min_item_rows)


def eligible_interactions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings whose user and item both pass their gates."""
    return _prepared(spark, tables_dir, once=False).rows.select("user_id", "item_id", "score")


def user_histories_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's full rating history as one ordered list."""
    return prepare.user_histories(ratings_interactions(spark, tables_dir))


def item_raters_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each eligible item, its eligible raters and their scores as one ordered list."""
    return prepare.item_raters(eligible_interactions_query(spark, tables_dir))


def split_seed_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible users' positive ratings flagged as seed or overflow."""
    return _prepared(spark, tables_dir, once=False).history


# ---------------------------------------------------------------- similarity steps


def _distinct_products(prepared: recommender.Prepared, norms: DataFrame | None = None) -> tuple[DataFrame, int | None]:
    """The products and the tasks they need. Repeated rows give equal products, so they are merged before they are paired."""
    rows = prepared.rows.select("user_id", "item_id", "score", "user_rows")
    tasks = similarity.pairing_tasks(rows) if prepared.once else None
    rows = rows.distinct()
    if norms is not None:
        rows = similarity.with_norms(rows, norms, prepared.hot_items)
    return similarity.distinct_pair_products(similarity.co_rated_pairs(rows, DEFAULTS.pair_chunk_rows, tasks)), tasks


def item_squared_norms_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared length of each eligible item's rating vector."""
    return similarity.item_squared_norms(_prepared(spark, tables_dir, once=False).rows)


def co_rated_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of two rows of one eligible user with different items, and their product."""
    rows = _prepared(spark, tables_dir).rows.select("user_id", "item_id", "score", "user_rows")
    return similarity.co_rated_pairs(rows, DEFAULTS.pair_chunk_rows).select(*PAIR_COLUMNS)


def distinct_pair_products_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-rated pair rows with equal products of one user and pair counted once."""
    return _distinct_products(_prepared(spark, tables_dir))[0].select(*PAIR_COLUMNS)


def pair_dot_products_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dot product of every co-rated item pair, zero and negative included."""
    return similarity.pair_dot_products(*_distinct_products(_prepared(spark, tables_dir)))


def pair_cosine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of every co-rated item pair before the threshold; null for a zero norm."""
    prepared = _prepared(spark, tables_dir)
    products, tasks = _distinct_products(prepared, similarity.item_squared_norms(prepared.rows))
    return similarity.pair_cosine(similarity.pair_dot_products(products, tasks))


def _thresholded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommender.passing_pairs(_prepared(spark, tables_dir), DEFAULTS)


def threshold_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs whose cosine reaches 0.4."""
    return _thresholded(spark, tables_dir)


def symmetrize_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thresholded pairs in both directions."""
    return similarity.symmetrize_pairs(_thresholded(spark, tables_dir))


def top_neighbors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's 30 best partners by raw cosine, ranked."""
    edges = similarity.symmetrize_pairs(_thresholded(spark, tables_dir))
    return similarity.top_neighbors(edges, DEFAULTS.max_neighbors)


def normalize_neighbors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top partners with cosine scaled by each item's best cosine."""
    return similarity.normalize_neighbors(top_neighbors_query(spark, tables_dir))


def item_neighbors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item neighbours over ratings with the default parameters."""
    return recommender.neighbors_from(_prepared(spark, tables_dir), DEFAULTS)


def item_neighbors_strict_gates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item neighbours over ratings with gates that remove light and heavy users and rare items."""
    return recommender.neighbors_from(_prepared(spark, tables_dir, STRICT_GATES), STRICT_GATES)


# ---------------------------------------------------------------- scoring steps


def _sources(spark: SparkSession, tables_dir: str):
    prepared = _prepared(spark, tables_dir)
    sources = scoring.drop_overflow_sources(
        prepared.rows.select("user_id", "item_id", "score"), prepared.history
    )
    return prepared, sources


def drop_overflow_sources_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The working set without each user's overflow items."""
    return _sources(spark, tables_dir)[1]


def expand_candidates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source rating paired with every neighbour of its item."""
    prepared, sources = _sources(spark, tables_dir)
    neighbors = recommender.neighbors_from(prepared, DEFAULTS)
    return scoring.expand_candidates(sources, neighbors, prepared.hot_items).select(
        *CANDIDATE_COLUMNS
    )


def _unseen_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, sources = _sources(spark, tables_dir)
    neighbors = recommender.neighbors_from(prepared, DEFAULTS)
    candidates = scoring.expand_candidates(sources, neighbors, prepared.hot_items)
    tasks = scoring.candidate_tasks(prepared.rows, DEFAULTS.max_neighbors)
    busy = recommender.busy_users(prepared, DEFAULTS)
    return scoring.drop_seen_candidates(candidates, prepared.history, tasks, busy)


def drop_seen_candidates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates that are not among the user's seed items."""
    return _unseen_candidates(spark, tables_dir).select(*CANDIDATE_COLUMNS)


def weighted_contributions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate's similarity times the user's score for the source item."""
    return scoring.weighted_contributions(drop_seen_candidates_query(spark, tables_dir))


def boolean_contributions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate's similarity alone."""
    return scoring.boolean_contributions(drop_seen_candidates_query(spark, tables_dir))


def distinct_contributions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted contributions with equal values per user, source and candidate counted once."""
    contributions = scoring.weighted_contributions(_unseen_candidates(spark, tables_dir))
    return scoring.distinct_contributions(contributions).drop(scoring.USER_PART)


def candidate_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total weighted score per user and candidate, before the top-N cut."""
    prepared = _prepared(spark, tables_dir)
    neighbors = recommender.neighbors_from(prepared, DEFAULTS)
    return scoring.candidate_scores(recommender.contributions_from(prepared, neighbors, DEFAULTS))


def top_recommendations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 100 best candidates, ranked."""
    return scoring.top_recommendations(
        candidate_scores_query(spark, tables_dir), DEFAULTS.num_recommendations
    )


# ---------------------------------------------------------------- end to end


def _recommendations(spark: SparkSession, tables_dir: str, params: Params) -> DataFrame:
    prepared = _prepared(spark, tables_dir, params)
    neighbors = recommender.neighbors_from(prepared, params)
    return recommender.recommendations_from(prepared, neighbors, params)


def recommend_weighted_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 recommendations per user, weighted by the user's scores."""
    return _recommendations(spark, tables_dir, DEFAULTS)


def recommend_boolean_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 recommendations per user from rating presence alone."""
    return _recommendations(spark, tables_dir, DEFAULTS.with_(boolean_data=True))


def recommend_strict_gates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 weighted recommendations per user with strict gates and 15 seed items."""
    return _recommendations(spark, tables_dir, STRICT_GATES)


def fit_model_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both outputs of one fit, tagged ``neighbor`` and ``recommendation``.

    Both parts come from one plan over shared intermediates; Spark reuses the
    shuffles they have in common instead of recomputing them.
    """
    prepared = _prepared(spark, tables_dir)
    neighbors = recommender.neighbors_from(prepared, DEFAULTS)
    return recommender.tagged(neighbors, recommender.recommendations_from(prepared, neighbors, DEFAULTS))


def latest_ratings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating of each item: the latest usable one received."""
    return prepare.latest_interactions(as_interactions(read_table(spark, tables_dir, "ratings"), on_invalid="drop", keep=("received_at",)))


def item_neighbors_latest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item neighbours over the latest ratings, beside each pair's cosine over all ratings."""
    latest = latest_ratings_query(_sized(spark, tables_dir), tables_dir).select("user_id", "item_id", "score")
    neighbors = checkpointed(recommender.item_neighbors(latest, once=True))
    wanted = neighbors.select(F.least("item_id", "neighbor_id").alias("item_a"), F.greatest("item_id", "neighbor_id").alias("item_b")).distinct()
    prepared = _prepared(spark, tables_dir)
    cosines = similarity.pair_cosine(recommender.dots_of_pairs(wanted, prepared), similarity.item_squared_norms(prepared.rows))
    both = similarity.symmetrize_pairs(cosines).withColumnRenamed("cosine", "cosine_all_rows")
    return neighbors.join(both, ["item_id", "neighbor_id"], "left")


def recommend_every_user_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A list of 100 items on offer for every user, personal ones first, then popular ones."""
    interactions = ratings_interactions(spark, tables_dir)
    return serving.recommend_every_user(interactions, candidate_scores_query(spark, tables_dir), read_table(spark, tables_dir, "catalog"))


def explain_recommendations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each weighted recommendation the user's own item that speaks for it most."""
    prepared = _prepared(spark, tables_dir)
    contributions = recommender.contributions_from(prepared, recommender.neighbors_from(prepared, DEFAULTS), DEFAULTS)
    return serving.explain_recommendations(contributions, DEFAULTS.num_recommendations)


def evaluate_recommender_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each user's last liked item comes back, by method and similarity floor."""
    return evaluate(latest_ratings_query(spark, tables_dir))


def _history_and_stream(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The usable ratings received before the last fit as a table, and the later ones as a stream."""
    ratings = read_table(spark, tables_dir, "ratings")
    # As a pattern the path may name one file; a plain path must be a folder.
    stream = spark.readStream.schema(ratings.schema).parquet(f"{tables_dir.rstrip('/')}/ratings.parquet*")
    fitted = F.expr(f"timestamp '{LAST_FIT}'")
    history = as_interactions(ratings.where(F.col("received_at") < fitted), on_invalid="drop")
    return history, as_interactions(stream.where(F.col("received_at") >= fitted), on_invalid="drop")


def refresh_recommendations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists of the users with ratings since the last fit, which are read as a stream."""
    spark = _sized(spark, tables_dir)
    state_dir = f"{shared_folder(spark)}/refresh-{uuid.uuid4().hex}"
    history, new_ratings = _history_and_stream(spark, tables_dir)
    recommender.item_neighbors(history, once=True).write.parquet(f"{state_dir}/neighbors")
    lists = refresh_recommendations(new_ratings, history, spark.read.parquet(f"{state_dir}/neighbors"), state_dir)
    return _moved_from(state_dir, lists)


def refresh_item_neighbors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item neighbours over all ratings, those since the last fit read as a stream."""
    spark = _sized(spark, tables_dir)
    state_dir = f"{shared_folder(spark)}/refresh-{uuid.uuid4().hex}"
    history, new_ratings = _history_and_stream(spark, tables_dir)
    return _moved_from(state_dir, refresh_item_neighbors(new_ratings, history, state_dir))


def _moved_from(state_dir: str, result: DataFrame) -> DataFrame:
    """``result`` without the state folder it was read from, which the job made and nobody will go on with."""
    kept = checkpointed(result)
    delete_folder(result.sparkSession, state_dir)
    return kept


def neighbor_lists_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's neighbours as one best-first list."""
    return to_ranked_lists(
        item_neighbors_query(spark, tables_dir), "item_id", "neighbor_id", "similarity",
        list_col="neighbors",
    )


def recommendation_lists_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's recommendations as one best-first list."""
    return to_ranked_lists(
        recommend_weighted_query(spark, tables_dir), "user_id", "item_id", "score", list_col="items"
    )


def neighbor_report_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neighbour table as report lines, one per item."""
    return format_ranked_lists(
        item_neighbors_query(spark, tables_dir), "item_id", "neighbor_id", "similarity"
    )


def recommendation_report_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommendation table as report lines, one per user."""
    return format_ranked_lists(
        recommend_weighted_query(spark, tables_dir), "user_id", "item_id", "score"
    )


# ---------------------------------------------------------------- shard top-k


def _shard_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    candidates = read_table(spark, tables_dir, "shard_candidates").select(
        "shard_id", "group_id", "id", "score"
    )
    return top_k_per_group(candidates, ["shard_id", "group_id"], "score", "id", SHARD_TOP_K)


def top_k_per_group_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best candidates per shard and user, repeated ids kept."""
    return _shard_top_k(spark, tables_dir)


def merge_top_k_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-shard top 5 lists merged into one top 5 per user."""
    merged = merge_top_k([_shard_top_k(spark, tables_dir)], ["group_id"], "score", "id", SHARD_TOP_K)
    return merged.select("group_id", "id", "score", "rank")
