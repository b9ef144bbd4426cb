"""Hashed buckets and IDF weights against a plain-Python MurmurHash3."""

from __future__ import annotations

import math
from collections import Counter

from alertlens.plans import training


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Signed 32-bit MurmurHash3 (x86 variant) of ``data``."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    k = 0
    tail = data[n:]
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(term: str, n: int = 65_536) -> int:
    return murmur3_x86_32(term.encode("utf-8")) % n


def test_known_buckets():
    assert [bucket(t) for t in ["fire", "robbery", "accident", "crime", "car", ""]] == [
        26263, 55038, 10764, 33803, 6042, 52572]


def test_hashing_tf_and_idf_match_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tokens = training.remove_stop_words(spark, folder).collect()
    want = Counter((r.Columnid, bucket(r.token)) for r in tokens)
    got = {(r.Columnid, r.bucket): r.tf for r in training.hashing_tf(spark, folder).collect()}
    assert got == {k: float(v) for k, v in want.items()}

    from alertlens.operators.features import terms
    rows = terms(training.usable_rows(spark, folder), "Tweet").select("filtered_words").collect()
    df = Counter()
    for r in rows:
        df.update({bucket(t) for t in r.filtered_words})
    n = len(rows)
    idf = {r.bucket: (r.df, r.idf) for r in training.idf_weights(spark, folder).collect()}
    assert set(idf) == set(df)
    for b, (d, w) in idf.items():
        assert d == df[b] and math.isclose(w, math.log((n + 1) / (d + 1)), rel_tol=1e-12)


def java_split_tokens(text: str) -> list[str]:
    """Lower-case, split at each white-space character, trailing empty tokens dropped."""
    import re
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenize_matches_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    got = {}
    for r in training.tokenize(spark, folder).collect():
        got.setdefault(r.Columnid, {})[r.position] = r.token
    rows = training._per_columnid(spark, folder).select("Columnid", "Tweet").collect()
    for r in rows:
        want = java_split_tokens(r.Tweet)
        have = [got.get(r.Columnid, {})[i] for i in range(len(got.get(r.Columnid, {})))]
        assert have == want, r.Columnid


def test_tf_idf_matches_brute_force(spark, data_root):
    from alertlens.operators.filters import english_stop_words
    from alertlens.plans import wire
    folder = f"{data_root}/sf0.001"
    idf = {r.bucket: r.idf for r in training.idf_weights(spark, folder).collect()}
    stop = set(english_stop_words())
    want = {}
    for r in wire.split_place_body(spark, folder).collect():
        counts = Counter(bucket(t) for t in java_split_tokens(r.Tweet) if t not in stop)
        for b, n in counts.items():
            w = n * idf.get(b, 0.0)
            if w != 0.0:
                want[(r.id, b)] = w
    got = {(r.id, r.bucket): r.weight for r in training.tf_idf(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in got)
