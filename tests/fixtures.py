"""Small hand-checked inputs and their expected outputs.

Expected values follow from the definitions of the recommender: gates on raw
rows, cosine over all surviving raters, distinct products and contributions
per user, threshold then top-k then scaling, ties to the smaller id.
"""

# The 5 x 5 sample matrix, zeros included, one row per cell.
SAMPLE_MATRIX = {
    1: [1, 2, 3, 0, 1],
    2: [2, 1, 0, 3, 1],
    3: [1, 1, 1, 0, 0],
    4: [0, 0, 1, 1, 1],
    5: [1, 2, 0, 0, 0],
}
SAMPLE_ROWS = [
    (user, item, score)
    for item in range(1, 6)
    for user, scores in SAMPLE_MATRIX.items()
    for score in [scores[item - 1]]
]

SAMPLE_NEIGHBORS = {
    1: [(2, 1.0), (4, 0.857143), (5, 0.782461), (3, 0.544836)],
    2: [(1, 1.0), (3, 0.797724), (5, 0.654654)],
    3: [(5, 1.0), (2, 0.958514), (1, 0.654654)],
    4: [(5, 1.0), (1, 0.981981)],
    5: [(4, 1.0), (3, 0.953463), (1, 0.896421), (2, 0.75)],
}

SAMPLE_RECS_DEFAULT = {
    1: [(4, 1.857143)],
    2: [(3, 2.840858)],
    3: [(5, 2.437114), (4, 0.857143)],
    4: [(1, 2.533056), (2, 1.708514)],
    5: [(3, 2.140284), (5, 2.091768), (4, 0.857143)],
}
SAMPLE_RECS_BOOLEAN = {
    1: [(4, 1.857143)],
    2: [(3, 2.296022)],
    3: [(5, 3.437114), (4, 1.857143)],
    4: [(1, 3.533056), (2, 2.708514)],
    5: [(5, 3.437114), (3, 2.296022), (4, 1.857143)],
}
SAMPLE_RECS_ONE_SEED = {
    1: [(5, 3.0), (2, 2.875543), (1, 1.963961)],
    2: [(5, 3.0), (1, 2.945942), (2, 0.0)],
    3: [(2, 1.0), (4, 0.857143), (5, 0.782461), (3, 0.544836)],
    4: [(5, 1.0), (2, 0.958514), (1, 0.654654), (4, 0.0)],
    5: [(1, 2.0), (3, 1.595448), (5, 1.309307), (4, 0.0)],
}
SAMPLE_RECS_SHORT = {
    1: [(4, 1.857143)],
    2: [(3, 1.751187)],
    3: [(5, 1.0)],
    4: [(1, 0.981981)],
    5: [(3, 1.595448)],
}

GATES_ROWS = [
    (1, 10, 2), (1, 20, 1), (1, 30, 0), (2, 10, 1), (2, 20, 2), (2, 40, 1),
    (3, 30, 5), (3, 10, 0), (4, 10, 1), (4, 20, 1), (4, 50, 1), (4, 60, 1),
]
DUPLICATE_ROWS = [(1, 10, 1), (1, 10, 1), (1, 20, 2), (2, 10, 1), (2, 10, 3), (2, 30, 1)]
NEGATIVE_ROWS = [(1, 10, 2), (1, 20, 2), (1, 30, -1), (2, 10, 1), (2, 30, 3), (2, 40, 3)]
TIE_ROWS = [(1, 10, 1), (1, 20, 1), (2, 10, 1), (2, 30, 1), (3, 20, 1), (3, 30, 1)]
RARE_SEED_ROWS = [(1, 99, 5), (1, 10, 2), (2, 10, 2), (2, 20, 1), (3, 10, 1), (3, 20, 2)]

# Per-shard candidate scores for one group, every id equal to 1.
SHARD_ONE = [0, 3, 2, 1, 10, 18, 7, 11, 6]
SHARD_TWO = [0, 30, 28, 1, 10, 18]
