"""Turn result frames into plain dictionaries for comparison."""

from collections import defaultdict


def ranked(df, key, id_col, value_col, rank_col="rank"):
    """``{key: [(id, value), ...]}`` ordered by rank; also checks ranks are 1..n."""
    groups = defaultdict(list)
    for row in df.collect():
        groups[row[key]].append((row[rank_col], row[id_col], row[value_col]))
    out = {}
    for k, entries in groups.items():
        entries.sort()
        assert [e[0] for e in entries] == list(range(1, len(entries) + 1)), (k, entries)
        out[k] = [(e[1], e[2]) for e in entries]
    return out


def assert_ranked_close(actual, expected, tol=1e-6):
    assert set(actual) == set(expected), (sorted(actual), sorted(expected))
    for k in expected:
        got, want = actual[k], expected[k]
        assert [g[0] for g in got] == [w[0] for w in want], (k, got, want)
        for (_, g), (_, w) in zip(got, want):
            assert abs(g - w) <= tol, (k, got, want)
