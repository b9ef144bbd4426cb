"""Places suggested for typed lines, against a comparison with every name."""

import random
import re

from pyspark.sql import functions as F

from alertlens.operators.suggestions import suggest
from alertlens.plans import geo

PLACES = "place string, lat double, lng double"


def suggested(spark, names, lines, most=10):
    gazetteer = spark.createDataFrame([(n, 40.0 + i / 1000, -74.0) for i, n in enumerate(names)], PLACES)
    found = {line: {} for line in lines}
    for r in suggest(spark.createDataFrame([(x,) for x in lines], "place_key string"), gazetteer, most).collect():
        found[r.place_key][r.rank] = r.name
    assert all(sorted(x) == list(range(1, len(x) + 1)) for x in found.values())
    return {line: [x[i] for i in sorted(x)] for line, x in found.items()}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def by_comparison(names, line):
    """Scores of all names that fit, every run of words compared with every name."""
    words, fits = line.split(), []
    for first in range(len(words)):
        for last in range(first, len(words)):
            run = "".join(words[first:last + 1])
            if run[0] == "&" or run[-1] == "&":
                continue
            for name in names:
                text = name.replace(" ", "")
                away = edits(run, text)
                if any(run[:i] + run[i + 1] + run[i] + run[i + 2:] == text for i in range(len(run) - 1)):
                    away = min(away, 1)
                elif away > int(0.2 * max(len(run), len(text)) + 1e-9):
                    continue
                if re.findall("[0-9]+", run) == re.findall("[0-9]+", text):
                    fits.append((first, last, away, max(len(run), len(text)) - away, name))
    whole = "".join(words)
    fits += [(0, len(words) - 1, 0, len(whole), n) for n in names if n.replace(" ", "").startswith(whole)]
    kept = [f for f in fits if not any(g[0] <= f[0] and g[1] >= f[1] and g[2] < f[2] for g in fits)]
    scores = {}
    for *_, agree, name in kept:
        scores[name] = max(scores.get(name, 0), agree / max(len(whole), len(name.replace(" ", ""))))
    return sorted(scores, key=lambda n: (-scores[n], n))


def test_typed_lines_made_up_for_the_test(spark):
    names = ["Harbor Street", "Harbor Plaza", "Mill Lane", "Hill Lane", "Elm Road", "Harbor Street & Mill Lane", "West 45 Street", "Côte Park"]
    want = {"hrabor street": ["harbor street"], "lem road": ["elm road"], "harbors treet": ["harbor street", "harbor street & mill lane"],
            "harb": ["harbor plaza", "harbor street", "harbor street & mill lane"], "mill lane": ["mill lane"],
            "elm rd and côte park": ["cote park", "elm road"], "corner of mlil ln, northbound": ["mill lane"],
            "harbor st and mill ln": ["harbor street & mill lane", "harbor street", "mill lane"],
            "west 46 street": [], "&": [], "": [], "x" * 5000: [], "elm road " * 300: ["elm road"]}
    assert suggested(spark, names, want) == want


def test_every_fit_is_found_and_ranked(spark):
    # place names and misspelt lines made up for the test
    pick = random.Random(9)
    word = lambda: "".join(pick.choices("abcd", k=pick.randint(2, 7)))
    names = {" ".join([word(), *pick.choice([["street"], ["road"], [], ["lane", "&", word(), "road"], ["7", "street"]])]) for _ in range(120)}
    lines = set()
    for name in sorted(names) * 3:
        line = pick.choice(["", "", "off ", pick.choice(sorted(names)) + " & "]) + name
        for _ in range(pick.randint(0, 3)):
            at = pick.randrange(len(line) + 1)
            line = line[:at] + pick.choice(["", "a", "x", line[at:at + 2][::-1]]) + line[at + pick.randint(1, 2):]
        lines.add(" ".join(line[:pick.choice([100, 100, 6])].split()))
    plain = spark.createDataFrame([(x,) for x in lines], "line string").filter(F.col("line") == geo.tx.place_key(F.col("line")))
    from alertlens.operators.suggestions import place_words
    words = {r.line: r.words for r in plain.withColumn("words", place_words(F.col("line"))).collect() if r.words}
    got = suggested(spark, sorted(names), words, 5)
    assert got == {line: by_comparison(sorted(names), w)[:5] for line, w in words.items()}
    assert sum(len(x) > 1 for x in got.values()) > 30


def test_positions_and_all_lines(spark, data_root):
    gazetteer = spark.createDataFrame([("Mill Ln", 1.0, 2.0), ("mill lane", 1.0, 3.0), ("Elm Road", None, None), ("ELM RD", 4.0, 5.0), (None, 1.0, 1.0)], PLACES)
    keys = spark.createDataFrame([("mill lane",), ("elm road",), ("elm road",), (None,)], "place_key string")
    assert {tuple(r) for r in suggest(keys, gazetteer).collect()} == {("mill lane", 1, "mill lane", None, None), ("elm road", 1, "elm road", 4.0, 5.0)}
    assert suggest(keys, gazetteer.limit(0)).count() == suggest(keys.limit(0), gazetteer).count() == 0
    got = geo.suggest_places(spark, f"{data_root}/sf0.001")
    located = geo.gazetteer_normalise(spark, f"{data_root}/sf0.001").select("place_key")
    typed = spark.read.parquet(f"{data_root}/sf0.001/place_lookups.parquet").select(geo.tx.place_key(F.col("line")).alias("place_key")).distinct()
    exact = typed.join(located, "place_key").filter("place_key <> ''")
    assert exact.join(got, "place_key", "left_anti").count() == 0 < exact.count()


def test_names_are_compared_once(spark):
    gazetteer = spark.createDataFrame([("Harbor Street", 40.0, -74.0)], PLACES)
    found = suggest(spark.createDataFrame([("harbour street",)], "place_key string"), gazetteer)
    assert "levenshtein" not in found._jdf.queryExecution().optimizedPlan().toString()  # only stored comparisons are read
    assert [r.name for r in found.collect()] == ["harbor street"]
