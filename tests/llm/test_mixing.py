"""Source mixing against targets worked out one source at a time."""

from collections import defaultdict

from alertlens.llm.mixing import mixture


def targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        left, share = total - sum(full.values()), sum(w for s, w in weight.items() if s not in full)
        over = [s for s in order if s not in full and left * weight[s] / share > most * sizes[s]]
        if not over:
            return {s: full.get(s, left * weight[s] / share if share else 0) for s in order}
        full |= {s: most * sizes[s] for s in over}


def test_targets_and_words_taken(spark):
    rows = [(i, "w " * (i * 37 % 90), s) for i in range(3000) for s in [["big", "b", "Z", "é", "😀", None, ""][min(i % 19, 6)]]]
    rows += [(5000, "long " * 20_000, "big"), (5001, None, "none"), (5002, "", "b")]
    frame = spark.createDataFrame([(d, t, s, 1) for d, t, s in rows], "doc_id long, text string, source string, size int")
    got, sizes = mixture(frame.repartition(3)).collect(), defaultdict(int)
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want, taken = targets(sizes), defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * max(1, r.target)
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    for source, target in want.items():
        assert abs(taken[source] - target) <= 0.01 * target + 1, source
    again = {(r.doc_id, r.copies) for r in mixture(frame.repartition(5)).collect()}
    assert again == {(r.doc_id, r.copies) for r in got}


def test_preferred_documents_are_taken_more_often(spark):
    frame = spark.range(4000).selectExpr("id as doc_id", "repeat('w ', 10) as text",
                                         "if(id < 3000, 'a', 'b') as source", "if(id % 2 = 0, 3, 1) as liking")
    got = mixture(frame, weights=(1, 1), preference="liking").where("source = 'a'").collect()
    even, odd = (sum(r.copies for r in got if r.doc_id % 2 == k) for k in (0, 1))
    assert 2.5 < even / odd < 3.5 and sum(r.copies * r.size for r in got) == 20_000


def test_no_rows_and_no_words(spark):
    frame = spark.createDataFrame([(1, None, None), (1, None, None)], "doc_id long, text string, source string")
    assert [(r.size, r.target, r.copies) for r in mixture(frame).collect()] == [(0, 0.0, 0)] * 2
    assert mixture(frame.limit(0)).count() == 0
