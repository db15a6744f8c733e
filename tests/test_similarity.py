"""The title score against a plain dynamic-programming version of its definition."""

from hypothesis import given, settings
from hypothesis import strategies as st

from riffcat.functions.similarity import partial_token_set_ratio, similar_pairs


def lcs(a, b):
    m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            m[i + 1][j + 1] = m[i][j] + 1 if x == y else max(m[i][j + 1], m[i + 1][j])
    return m[-1][-1]


def brute(s1, s2):
    t1, t2 = set(s1.split()), set(s2.split())
    if not t1 or not t2:
        return 0.0
    if t1 & t2:
        return 100.0
    a, b = " ".join(sorted(t1)), " ".join(sorted(t2))
    if len(a) > len(b):
        a, b = b, a
    best = 0.0
    pairs = [(a, b), (b, a)] if len(a) == len(b) else [(a, b)]
    for x, y in pairs:
        for start in range(1 - len(x), len(y)):
            w = y[max(0, start):min(len(y), start + len(x))]
            best = max(best, 200.0 * lcs(x, w) / (len(x) + len(w)))
    return best


def test_known_scores():
    assert round(partial_token_set_ratio("Necromancer", "Nekromancer"), 2) == 90.91
    assert partial_token_set_ratio("Necropolis", "Nekropolis") == 90.0
    assert partial_token_set_ratio("FROST", "frost") == 0.0
    assert partial_token_set_ratio("", "x") == 0.0


titles = st.text(alphabet="abcdeAB ()", max_size=14)


@settings(max_examples=300, deadline=None)
@given(titles, titles)
def test_score_equals_definition(s1, s2):
    assert abs(partial_token_set_ratio(s1, s2) - brute(s1, s2)) < 1e-9


@settings(max_examples=100, deadline=None)
@given(st.lists(titles, max_size=8))
def test_pruned_pairs_equal_all_pairs(ts):
    got = sorted((i, j) for i, j, _ in similar_pairs(ts, 90.0))
    want = sorted((i, j) for i in range(len(ts)) for j in range(len(ts)) if brute(ts[i], ts[j]) > 90.0)
    assert got == want
