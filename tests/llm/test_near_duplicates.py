"""Near-duplicate groups against comparison of all pairs on made-up texts."""

import random
import re

from alertlens.llm.near_duplicates import near_duplicate_groups


def expected(rows, shingle, percent):
    sets = {}
    for d, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[d] = {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()
    group = {d: d for d in sets}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and \
                    100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return sorted((d, len(sets[d]), top(d), top(d) == d) for d in sets)


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = str(pick.randrange(10**6))
    return words


def test_equals_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("alertlens.llm.near_duplicates.CHUNK", 20)
    pick, texts = random.Random(5), []
    for size, copies in ((100, 90), (60, 40), (300, 15), (8, 30)):
        base = [str(pick.randrange(10**6)) for _ in range(size)]
        texts += [edited(pick, base, pick.randrange(size // 8 + 1)) for _ in range(copies)]
    texts += [edited(pick, pick.choice(texts), 3) for _ in range(40)]
    rows = [(d * 3 - 50, " ".join(x)) for d, x in enumerate(pick.sample(texts, len(texts)))]
    rows += [(9000, None), (9001, ""), (9002, "One"), (9003, " one\n"), (9004, "one two"), (9005, "Ünd one"),
             (9006, "ÜND one"), (9007, "y" * 50_000), (9008, "y" * 50_000)]
    frame = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, component_id int")
    got = sorted(map(tuple, near_duplicate_groups(frame.repartition(3), 2, 80).collect()))
    assert got == expected(rows, 2, 80)


def test_no_rows_and_no_ids(spark):
    frame = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicate_groups(frame, 5).collect()), key=str)
    assert got == [(1, 1, 1, True)] * 2 + [(None, 1, None, True)] * 2
    assert near_duplicate_groups(frame.limit(0)).count() == 0
