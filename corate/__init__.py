"""corate: item-to-item collaborative filtering on Spark DataFrames.

From ``(user_id, item_id, score)`` rows it finds each item's most similar
items by cosine over user ratings and ranks the top recommendations for each
user, weighted by rating or from implicit feedback.
"""

from corate.params import DEFAULTS, STRICT_GATES, Params
from corate.plans.recommender import Model, fit, item_neighbors, recommend

__all__ = ["DEFAULTS", "STRICT_GATES", "Model", "Params", "fit", "item_neighbors", "recommend"]
