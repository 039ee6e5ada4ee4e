"""DataFrame-to-DataFrame operators of the recommender.

``prepare`` holds the gates and the seed split, ``similarity`` the item-pair
cosine steps, ``scoring`` the candidate steps, ``topk`` the ranking, and
``nesting`` the list view of ranked tables.
"""
