"""Partial token-set similarity of two titles, on a 0 to 100 scale.

The score is used to find editions of the same album.  Both titles are split on
whitespace into token sets (case-sensitive).  An empty set scores 0 and a shared
token scores 100.  Otherwise each set is sorted and joined with single spaces, the
shorter string ``a`` slides along the longer one (both ways when they are equally
long), each window ``w`` of ``a``'s length is cut short at either end, and the best
``200 * LCS(a, w) / (len(a) + len(w))`` is the score, where LCS is the length of the
longest common subsequence.

This module is plain Python; Spark calls it per artist through ``applyInPandas``.
"""

from __future__ import annotations

from collections import Counter


def lcs_length(a: str, w: str, masks: dict[str, int] | None = None) -> int:
    """Length of the longest common subsequence, by the bit-vector method.

    Each bit of ``v`` stands for one character of ``a``; one pass over ``w``
    costs a few big-integer operations per character.
    """
    if not a or not w:
        return 0
    if masks is None:
        masks = char_masks(a)
    full = (1 << len(a)) - 1
    v = full
    for ch in w:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def char_masks(a: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def _best_window(a: str, b: str) -> tuple[int, int]:
    """Best (lcs, window length) of ``a`` against every window of ``b``.

    Windows start from ``1 - len(a)`` to ``len(b) - 1``; the ones hanging over an
    end are cut short.  The pair is compared by the score it gives.
    """
    la, lb = len(a), len(b)
    masks = char_masks(a)
    best_num, best_den = 0, la + 1
    for start in range(1 - la, lb):
        lo, hi = max(0, start), min(lb, start + la)
        w = b[lo:hi]
        lcs = lcs_length(a, w, masks)
        den = la + len(w)
        if lcs * best_den > best_num * den:
            best_num, best_den = lcs, den
    return best_num, best_den


def partial_ratio(a: str, b: str) -> float:
    if not a or not b:
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    num, den = _best_window(a, b)
    if len(a) == len(b):
        num2, den2 = _best_window(b, a)
        if num2 * den > num * den2:
            num, den = num2, den2
    return 200.0 * num / den


def token_sets(title: str | None) -> frozenset[str]:
    return frozenset(title.split()) if title else frozenset()


def _upper_bound(a: str, b: str) -> float:
    """An upper bound of ``partial_ratio(a, b)`` from character counts alone.

    With ``m`` the size of the multiset intersection of the two strings, capped at
    the shorter length ``n``, no window can score above ``200 m / (n + m)``.
    """
    n = min(len(a), len(b))
    if n == 0:
        return 0.0
    m = min(n, sum((Counter(a) & Counter(b)).values()))
    return 200.0 * m / (n + m) if m else 0.0


def partial_token_set_ratio(s1: str | None, s2: str | None, threshold: float | None = None) -> float:
    """Score two titles; with ``threshold`` set, pairs that cannot exceed it score 0."""
    t1, t2 = token_sets(s1), token_sets(s2)
    if not t1 or not t2:
        return 0.0
    if t1 & t2:
        return 100.0
    a, b = " ".join(sorted(t1)), " ".join(sorted(t2))
    if threshold is not None and _upper_bound(a, b) <= threshold:
        return 0.0
    return partial_ratio(a, b)


def similar_pairs(titles: list[str | None], threshold: float = 90.0,
                  include_self: bool = True) -> list[tuple[int, int, float]]:
    """All index pairs (i, j) whose score is above ``threshold``, both orders.

    A title with tokens scores 100 with itself; ``include_self=False`` leaves those
    pairs out.  The score is symmetric, so each unordered pair is scored once.
    """
    sets = [token_sets(t) for t in titles]
    joined = [" ".join(sorted(s)) for s in sets]
    out: list[tuple[int, int, float]] = []
    n = len(titles)
    for i in range(n):
        if not sets[i]:
            continue
        for j in range(i if include_self else i + 1, n):
            if not sets[j]:
                continue
            if sets[i] & sets[j]:
                score = 100.0
            else:
                a, b = joined[i], joined[j]
                if _upper_bound(a, b) <= threshold:
                    continue
                score = partial_ratio(a, b)
            if score > threshold:
                out.append((i, j, score))
                if i != j:
                    out.append((j, i, score))
    return out
