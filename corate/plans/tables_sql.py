"""The results of the table jobs stated in SQL (DuckDB dialect), as a cross-check.

Each constant reads the tables as views under their own names and states
what the job of the same name in ``corate.plans.tables`` returns, written
directly from the definitions with self-joins and window functions. Tests
run both and compare.
"""

from __future__ import annotations

from corate.params import DEFAULTS, STRICT_GATES, Params

LENIENT_RATINGS = (
    "SELECT user_id, item_id, score FROM ratings "
    "WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score)"
)


def recommender_ctes(source: str, p: Params, model: str = "neighbors") -> str:
    """``WITH`` clauses for every stage of the recommender over ``source`` rows.

    ``source`` is a query returning ``(user_id, item_id, score)``, ``model`` the
    neighbour table that candidates come from. The stages
    are named ``users``, ``items``, ``kept``, ``norms``, ``pairs``, ``dpairs``,
    ``dots``, ``cosines``, ``passed``, ``edges``, ``topnb``, ``neighbors``,
    ``history``, ``sources``, ``candidates``, ``unseen``, ``contribs``,
    ``dcontribs``, ``scores`` and ``recs``.
    """
    floor = max(p.min_user_prefs, 1)
    weight = "similarity" if p.boolean_data else "similarity * score"
    return f"""
WITH src AS ({source}),
users AS (
  SELECT user_id, count(*)::BIGINT AS n_prefs FROM src WHERE score > 0
  GROUP BY user_id HAVING count(*) BETWEEN {floor} AND {p.max_user_prefs}),
items AS (
  SELECT item_id, count(*)::BIGINT AS n_rows FROM src
  GROUP BY item_id HAVING count(*) >= {p.min_item_rows}),
kept AS (
  SELECT user_id, item_id, score FROM src
  WHERE user_id IN (SELECT user_id FROM users) AND item_id IN (SELECT item_id FROM items)),
norms AS (SELECT item_id, sum(score * score) AS sq_norm FROM kept GROUP BY item_id),
pairs AS (
  SELECT x.user_id, x.item_id AS item_a, y.item_id AS item_b, x.score * y.score AS product
  FROM kept x JOIN kept y ON x.user_id = y.user_id AND x.item_id < y.item_id),
dpairs AS (SELECT DISTINCT user_id, item_a, item_b, product FROM pairs),
dots AS (SELECT item_a, item_b, sum(product) AS dot FROM dpairs GROUP BY item_a, item_b),
cosines AS (
  SELECT d.item_a, d.item_b, d.dot / nullif(sqrt(a.sq_norm * b.sq_norm), 0) AS cosine
  FROM dots d JOIN norms a ON a.item_id = d.item_a JOIN norms b ON b.item_id = d.item_b),
passed AS (SELECT * FROM cosines WHERE cosine >= CAST({float(p.min_similarity)!r} AS DOUBLE)),
edges AS (
  SELECT item_a AS item_id, item_b AS neighbor_id, cosine FROM passed
  UNION ALL SELECT item_b, item_a, cosine FROM passed),
topnb AS (
  SELECT * FROM (
    SELECT item_id, neighbor_id, cosine,
      row_number() OVER (PARTITION BY item_id ORDER BY cosine DESC, neighbor_id)::BIGINT AS rank
    FROM edges) WHERE rank <= {p.max_neighbors}),
neighbors AS (
  SELECT item_id, neighbor_id, cosine,
    CASE WHEN max(cosine) OVER (PARTITION BY item_id) = 0 THEN 0.0
         ELSE cosine / max(cosine) OVER (PARTITION BY item_id) END AS similarity,
    rank
  FROM topnb),
history AS (
  SELECT user_id, item_id, score,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) <= {p.max_seed_items}
      AS is_seed
  FROM src WHERE score > 0 AND user_id IN (SELECT user_id FROM users)),
sources AS (
  SELECT k.* FROM kept k WHERE NOT EXISTS (
    SELECT 1 FROM history h
    WHERE NOT h.is_seed AND h.user_id = k.user_id AND h.item_id = k.item_id)),
candidates AS (
  SELECT s.user_id, s.item_id AS source_id, n.neighbor_id AS item_id, n.similarity, s.score
  FROM sources s JOIN {model} n ON n.item_id = s.item_id),
unseen AS (
  SELECT c.* FROM candidates c WHERE NOT EXISTS (
    SELECT 1 FROM history h
    WHERE h.is_seed AND h.user_id = c.user_id AND h.item_id = c.item_id)),
contribs AS (SELECT user_id, source_id, item_id, {weight} AS contribution FROM unseen),
dcontribs AS (SELECT DISTINCT user_id, source_id, item_id, contribution FROM contribs),
scores AS (
  SELECT user_id, item_id,
    CAST(sum(CAST(floor(contribution * 1e9 + 0.5) AS BIGINT)) AS DOUBLE) / 1e9 AS score
  FROM dcontribs GROUP BY user_id, item_id),
recs AS (
  SELECT * FROM (
    SELECT user_id, item_id, score,
      row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::BIGINT AS rank
    FROM scores) WHERE rank <= {p.num_recommendations})
"""


def six_decimals_sql(expr: str) -> str:
    """``expr`` rounded half up to six decimals, as fixed-notation text."""
    units = f"CAST(floor(({expr}) * 1e6 + 0.5) AS BIGINT)"
    return (
        f"(CASE WHEN {units} < 0 THEN '-' ELSE '' END"
        f" || CAST(abs({units}) // 1000000 AS VARCHAR) || '.'"
        f" || lpad(CAST(abs({units}) % 1000000 AS VARCHAR), 6, '0'))"
    )


def report_lines_sql(table: str, key: str, id_col: str, value_col: str) -> str:
    """``(key, line)``: one ``key<TAB>[(id,value), ...]`` line per key, best first."""
    entry = f"'(' || CAST({id_col} AS VARCHAR) || ',' || {six_decimals_sql(value_col)} || ')'"
    return (
        f"SELECT {key}, CAST({key} AS VARCHAR) || chr(9) || '[' || "
        f"string_agg({entry}, ', ' ORDER BY rank) || ']' AS line FROM {table} GROUP BY {key}"
    )


def _on_ratings(p: Params, final: str) -> str:
    return recommender_ctes(LENIENT_RATINGS, p) + final


_D = DEFAULTS

# ---------------------------------------------------------------- ingest

LENIENT_RATINGS_SQL = LENIENT_RATINGS

# Rating lines split at each space; fields 1 and 2 signed 64-bit integers,
# field 3 a finite decimal number.
_LINES = r"""
WITH parts AS (SELECT value, string_split(value, ' ') AS f FROM rating_lines),
parsed AS (
  SELECT value, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(f[3] AS DOUBLE) END AS raw_score
  FROM parts),
checked AS (
  SELECT value, user_id, item_id,
    CASE WHEN isfinite(raw_score) THEN raw_score END AS score,
    CASE WHEN n < 3 THEN 'too_few_fields'
         WHEN user_id IS NULL THEN 'bad_user_id'
         WHEN item_id IS NULL THEN 'bad_item_id'
         WHEN raw_score IS NULL OR NOT isfinite(raw_score) THEN 'bad_score' END AS reason
  FROM parsed)
"""

READ_RATING_LINES_LENIENT_SQL = (
    _LINES + "SELECT user_id, item_id, score FROM checked WHERE reason IS NULL"
)

REJECTED_RATING_LINES_SQL = _LINES + "SELECT value, reason FROM checked WHERE reason IS NOT NULL"

# ---------------------------------------------------------------- gates and views

POSITIVE_INTERACTIONS_SQL = f"SELECT * FROM ({LENIENT_RATINGS}) WHERE score > 0"

ELIGIBLE_USERS_SQL = _on_ratings(_D, "SELECT user_id, n_prefs FROM users")

ELIGIBLE_ITEMS_SQL = _on_ratings(_D, "SELECT item_id, n_rows FROM items")

ELIGIBLE_INTERACTIONS_SQL = _on_ratings(_D, "SELECT user_id, item_id, score FROM kept")

USER_HISTORIES_SQL = (
    "SELECT user_id, list({'item_id': item_id, 'score': score} ORDER BY item_id, score) AS items "
    f"FROM ({LENIENT_RATINGS}) GROUP BY user_id"
)

ITEM_RATERS_SQL = _on_ratings(
    _D,
    "SELECT item_id, list({'user_id': user_id, 'score': score} ORDER BY user_id, score) AS users "
    "FROM kept GROUP BY item_id",
)

SPLIT_SEED_ITEMS_SQL = _on_ratings(_D, "SELECT user_id, item_id, score, is_seed FROM history")

# ---------------------------------------------------------------- similarity steps

ITEM_SQUARED_NORMS_SQL = _on_ratings(_D, "SELECT item_id, sq_norm FROM norms")

CO_RATED_PAIRS_SQL = _on_ratings(_D, "SELECT user_id, item_a, item_b, product FROM pairs")

DISTINCT_PAIR_PRODUCTS_SQL = _on_ratings(_D, "SELECT user_id, item_a, item_b, product FROM dpairs")

PAIR_DOT_PRODUCTS_SQL = _on_ratings(_D, "SELECT item_a, item_b, dot FROM dots")

PAIR_COSINE_SQL = _on_ratings(_D, "SELECT item_a, item_b, cosine FROM cosines")

THRESHOLD_PAIRS_SQL = _on_ratings(_D, "SELECT item_a, item_b, cosine FROM passed")

SYMMETRIZE_PAIRS_SQL = _on_ratings(_D, "SELECT item_id, neighbor_id, cosine FROM edges")

TOP_NEIGHBORS_SQL = _on_ratings(_D, "SELECT item_id, neighbor_id, cosine, rank FROM topnb")

ITEM_NEIGHBORS_SQL = _on_ratings(
    _D, "SELECT item_id, neighbor_id, cosine, similarity, rank FROM neighbors"
)

NORMALIZE_NEIGHBORS_SQL = ITEM_NEIGHBORS_SQL

REFRESH_ITEM_NEIGHBORS_SQL = ITEM_NEIGHBORS_SQL

ITEM_NEIGHBORS_STRICT_GATES_SQL = _on_ratings(
    STRICT_GATES, "SELECT item_id, neighbor_id, cosine, similarity, rank FROM neighbors"
)

# ---------------------------------------------------------------- scoring steps

DROP_OVERFLOW_SOURCES_SQL = _on_ratings(_D, "SELECT user_id, item_id, score FROM sources")

EXPAND_CANDIDATES_SQL = _on_ratings(
    _D, "SELECT user_id, source_id, item_id, similarity, score FROM candidates"
)

DROP_SEEN_CANDIDATES_SQL = _on_ratings(
    _D, "SELECT user_id, source_id, item_id, similarity, score FROM unseen"
)

WEIGHTED_CONTRIBUTIONS_SQL = _on_ratings(
    _D, "SELECT user_id, source_id, item_id, contribution FROM contribs"
)

BOOLEAN_CONTRIBUTIONS_SQL = _on_ratings(
    _D, "SELECT user_id, source_id, item_id, similarity AS contribution FROM unseen"
)

DISTINCT_CONTRIBUTIONS_SQL = _on_ratings(
    _D, "SELECT user_id, source_id, item_id, contribution FROM dcontribs"
)

CANDIDATE_SCORES_SQL = _on_ratings(_D, "SELECT user_id, item_id, score FROM scores")

RECOMMEND_WEIGHTED_SQL = _on_ratings(_D, "SELECT user_id, item_id, score, rank FROM recs")

TOP_RECOMMENDATIONS_SQL = RECOMMEND_WEIGHTED_SQL

RECOMMEND_BOOLEAN_SQL = _on_ratings(
    _D.with_(boolean_data=True), "SELECT user_id, item_id, score, rank FROM recs"
)

RECOMMEND_STRICT_GATES_SQL = _on_ratings(
    STRICT_GATES, "SELECT user_id, item_id, score, rank FROM recs"
)

# ---------------------------------------------------------------- end to end

FIT_MODEL_SQL = _on_ratings(
    _D,
    "SELECT 'neighbor' AS kind, item_id AS key, neighbor_id AS id, similarity AS value, rank "
    "FROM neighbors UNION ALL "
    "SELECT 'recommendation', user_id, item_id, score, rank FROM recs",
)

NEIGHBOR_LISTS_SQL = _on_ratings(
    _D,
    "SELECT item_id, list({'neighbor_id': neighbor_id, 'similarity': similarity} ORDER BY rank) "
    "AS neighbors FROM neighbors GROUP BY item_id",
)

RECOMMENDATION_LISTS_SQL = _on_ratings(
    _D,
    "SELECT user_id, list({'item_id': item_id, 'score': score} ORDER BY rank) AS items "
    "FROM recs GROUP BY user_id",
)

NEIGHBOR_REPORT_LINES_SQL = _on_ratings(
    _D, report_lines_sql("neighbors", "item_id", "neighbor_id", "similarity")
)

RECOMMENDATION_REPORT_LINES_SQL = _on_ratings(
    _D, report_lines_sql("recs", "user_id", "item_id", "score")
)

# ---------------------------------------------------------------- shard top-k

TOP_K_PER_GROUP_SQL = """
SELECT * FROM (
  SELECT shard_id, group_id, id, score,
    row_number() OVER (PARTITION BY shard_id, group_id ORDER BY score DESC, id)::BIGINT AS rank
  FROM shard_candidates WHERE score IS NOT NULL AND NOT isnan(score))
WHERE rank <= 5
"""

MERGE_TOP_K_SQL = f"""
SELECT * FROM (
  SELECT group_id, id, score,
    row_number() OVER (PARTITION BY group_id ORDER BY score DESC, id)::BIGINT AS rank
  FROM ({TOP_K_PER_GROUP_SQL}))
WHERE rank <= 5
"""

# ---------------------------------------------------------------- latest ratings

LATEST_RATINGS_SQL = """
SELECT user_id, item_id, score, received_at AT TIME ZONE 'UTC' AS received_at FROM (
  SELECT user_id, item_id, score, received_at,
    row_number() OVER (PARTITION BY user_id, item_id ORDER BY received_at DESC, score DESC) AS place
  FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score))
WHERE place = 1"""

ITEM_NEIGHBORS_LATEST_SQL = (
    recommender_ctes(f"SELECT user_id, item_id, score FROM ({LATEST_RATINGS_SQL})", _D)
    + f""" SELECT n.item_id, n.neighbor_id, n.cosine, n.similarity, n.rank, c.cosine AS cosine_all_rows
FROM neighbors n LEFT JOIN ({PAIR_COSINE_SQL}) c
  ON c.item_a = least(n.item_id, n.neighbor_id) AND c.item_b = greatest(n.item_id, n.neighbor_id)"""
)

# ---------------------------------------------------------------- serving

EXPLAIN_RECOMMENDATIONS_SQL = _on_ratings(
    _D,
    """, weights AS (
  SELECT user_id, source_id, item_id,
    CAST(sum(CAST(floor(contribution * 1e9 + 0.5) AS BIGINT)) AS DOUBLE) / 1e9 AS weight
  FROM dcontribs GROUP BY ALL),
best AS (
  SELECT * FROM weights WHERE weight > 0
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY weight DESC, source_id) = 1)
SELECT r.user_id, r.item_id, r.rank, b.source_id AS because_item_id, b.weight
FROM recs r LEFT JOIN best b ON b.user_id = r.user_id AND b.item_id = r.item_id""",
)

RECOMMEND_EVERY_USER_SQL = _on_ratings(
    _D,
    """, personal AS (
  SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
  FROM scores WHERE score > 0 AND item_id IN (SELECT item_id FROM catalog)
  QUALIFY rank <= 100),
popular AS (
  SELECT item_id, count(DISTINCT user_id) AS n FROM src
  WHERE score > 0 AND item_id IN (SELECT item_id FROM catalog) GROUP BY item_id),
people AS (
  SELECT s.user_id, count(DISTINCT p.item_id) AS listed
  FROM (SELECT DISTINCT user_id FROM src) s LEFT JOIN personal p ON p.user_id = s.user_id GROUP BY s.user_id),
had AS (SELECT user_id, item_id FROM src UNION SELECT user_id, item_id FROM personal),
filled AS (
  SELECT u.user_id, i.item_id,
    u.listed + row_number() OVER (PARTITION BY u.user_id ORDER BY i.n DESC, i.item_id) AS rank
  FROM people u CROSS JOIN popular i ANTI JOIN had h ON h.user_id = u.user_id AND h.item_id = i.item_id)
SELECT user_id, item_id, rank, 'personal' AS origin FROM personal
UNION ALL SELECT user_id, item_id, rank, 'popular' FROM filled WHERE rank <= 100""",
)

_HISTORY = f"{LENIENT_RATINGS} AND received_at < TIMESTAMP '2026-06-01 00:00:00'"
_FITTED = f"({recommender_ctes(_HISTORY, _D)} SELECT * FROM neighbors)"

REFRESH_RECOMMENDATIONS_SQL = (
    recommender_ctes(LENIENT_RATINGS, _D, _FITTED)
    + f"""SELECT user_id, item_id, score, rank FROM recs WHERE user_id IN (
  SELECT user_id FROM ratings WHERE received_at >= TIMESTAMP '2026-06-01 00:00:00'
  AND item_id IS NOT NULL AND isfinite(score))"""
)

# ---------------------------------------------------------------- evaluation

_HELD_OUT = f"""
SELECT user_id, item_id FROM ({LATEST_RATINGS_SQL}) WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, item_id) = 1"""
_TRAINING = f"""
SELECT user_id, item_id, score FROM ({LATEST_RATINGS_SQL})
WHERE (user_id, item_id) NOT IN (SELECT (user_id, item_id) FROM ({_HELD_OUT}))"""
_POPULAR_LISTS = f"""
SELECT u.user_id, i.item_id, row_number() OVER (PARTITION BY u.user_id ORDER BY i.n DESC, i.item_id) AS rank
FROM ({_HELD_OUT}) u CROSS JOIN (SELECT item_id, count(*) AS n FROM ({_TRAINING}) WHERE score > 0 GROUP BY item_id) i
ANTI JOIN ({_TRAINING}) t ON t.user_id = u.user_id AND t.item_id = i.item_id
QUALIFY rank <= 100"""


def _quality_sql(method: str, floor: float, lists: str) -> str:
    return f"""
SELECT '{method}' AS method, CAST({floor} AS DECIMAL(2, 1)) AS min_similarity, count(*) AS users,
  count(served) AS served, count(hit) AS hits, count(hit) / nullif(count(*), 0) AS hit_rate,
  coalesce(sum(1 / hit), 0) / nullif(count(*), 0) AS mrr
FROM (
  SELECT h.user_id, max(l.user_id) AS served, min(CASE WHEN l.item_id = h.item_id THEN l.rank END) AS hit
  FROM ({_HELD_OUT}) h LEFT JOIN ({lists}) l ON l.user_id = h.user_id GROUP BY h.user_id)"""


EVALUATE_RECOMMENDER_SQL = " UNION ALL ".join(
    [_quality_sql("popular", 0.0, _POPULAR_LISTS)]
    + [
        _quality_sql(
            method,
            floor,
            recommender_ctes(_TRAINING, _D.with_(min_similarity=floor, boolean_data=method == "boolean"))
            + "SELECT user_id, item_id, rank FROM recs",
        )
        for floor in (0.1, 0.2, 0.4)
        for method in ("weighted", "boolean")
    ]
)
