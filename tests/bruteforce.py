"""A direct, single-machine statement of the recommender, for checking on small inputs.

It follows the definitions step by step with Python sets and loops, sharing
no code with the Spark operators.
"""

import math
from collections import Counter, defaultdict


def neighbors(rows, p):
    pos = Counter(u for u, _, s in rows if s > 0)
    users = {u for u, c in pos.items() if max(p.min_user_prefs, 1) <= c <= p.max_user_prefs}
    counts = Counter(i for _, i, _ in rows)
    items = {i for i, c in counts.items() if c >= p.min_item_rows}
    kept = [(u, i, s) for u, i, s in rows if u in users and i in items]
    sq = defaultdict(float)
    by_user = defaultdict(list)
    for u, i, s in kept:
        sq[i] += s * s
        by_user[u].append((i, s))
    products = defaultdict(set)
    for u, lst in by_user.items():
        for x in range(len(lst)):
            for y in range(x + 1, len(lst)):
                (i1, s1), (i2, s2) = lst[x], lst[y]
                if i1 != i2:
                    products[(u, min(i1, i2), max(i1, i2))].add(s1 * s2)
    dot = defaultdict(float)
    for (_, a, b), ps in products.items():
        for v in ps:
            dot[(a, b)] += v
    edges = defaultdict(list)
    for (a, b), d in dot.items():
        denom = math.sqrt(sq[a] * sq[b])
        if denom == 0:
            continue
        cos = d / denom
        if cos >= p.min_similarity:
            edges[a].append((b, cos))
            edges[b].append((a, cos))
    out = {}
    for i, lst in edges.items():
        top = sorted(lst, key=lambda e: (-e[1], e[0]))[: p.max_neighbors]
        best = top[0][1]
        out[i] = [(j, 0.0 if best == 0 else c / best, c) for j, c in top]
    return out, users, kept


def recommendations(rows, p):
    nb, users, kept = neighbors(rows, p)
    seeds, overflow = set(), set()
    per_user = defaultdict(list)
    for u, i, s in rows:
        if u in users and s > 0:
            per_user[u].append((i, s))
    for u, lst in per_user.items():
        for rank, (i, _) in enumerate(sorted(lst, key=lambda e: (-e[1], e[0]))):
            (seeds if rank < p.max_seed_items else overflow).add((u, i))
    contributions = defaultdict(set)
    for u, i, s in kept:
        if (u, i) in overflow:
            continue
        for j, sim, _ in nb.get(i, []):
            if (u, j) not in seeds:
                contributions[(u, i, j)].add(sim if p.boolean_data else sim * s)
    totals = defaultdict(int)
    for (u, _, j), cs in contributions.items():
        for c in cs:
            totals[(u, j)] += math.floor(c * 1e9 + 0.5)
    lists = defaultdict(list)
    for (u, j), units in totals.items():
        lists[u].append((j, units / 1e9))
    return {
        u: sorted(lst, key=lambda e: (-e[1], e[0]))[: p.num_recommendations]
        for u, lst in lists.items()
    }
