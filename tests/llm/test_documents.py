"""The document operators against plain versions, on small made-up rows."""

import math
import random
import time
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from moradia.llm.contamination import contaminated
from moradia.llm.language import UNKNOWN, language_shares
from moradia.llm.licenses import NOTICES, license_notices, license_templates
from moradia.llm.line_runs import LineRuns, remove_shared_lines
from moradia.llm.lm import levels_of, scored, token_hashes, token_probabilities, trained_model
from moradia.llm.spots import likeness, similar_documents, spots
from moradia.llm.tables import REMOVE_SHUFFLES, stored

# Made-up rows; the extra columns have the names that operators add or use.
SCHEMA = "doc_id bigint, text string, score double, at int, n_lines string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1.0, 2, "x") for i, t in texts], SCHEMA)


def sentence(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


ODD = [(100, None), (101, ""), (102, " \n\t "), (103, "one"), (103, "one"), (None, "no id"), (104, "x" * 50_000)]


def shuffle_files(spark):
    """The size of each shuffle file on this machine."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    files = [files.apply(i) for i in range(files.size())]
    return {file.getName(): file.length() for file in files if file.getName().startswith("shuffle_")}


def plain_classes(texts, n, percent):
    sets, parent = {}, {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, min(len(words), 1)))}
        parent[i] = i

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_shared_lines_go_except_in_the_largest_document(spark):
    rng = random.Random(3)
    lines = [sentence(k, 9) for k in range(12)] + ["short", ""]
    texts = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 7)))) for i in range(40)] + [x for x in ODD if x[0]]
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    rows = remove_shared_lines(table(spark, texts), batches=3, fanout=2).collect()
    kept = Counter((r.doc_id, r.text or "", r.n_dropped) for r in rows)
    expected = Counter()
    for i, text in texts:
        own = (text or "").split("\n")
        stay = [x for x in own if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected[i, "\n".join(stay), len(own) - len(stay)] += 1
    assert kept == expected
    assert remove_shared_lines(table(spark, [])).count() == 0


def test_runs_are_merged_and_later_batches_count(spark):
    runs, line = LineRuns(min_docs=3, fanout=2), sentence(1, 10)
    for i in range(4):
        runs.add(table(spark, [(i, line)]))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert [r.last_doc for r in runs.shared().collect()] == [3]


def test_benchmark_passages_are_found_whole_and_reordered(spark):
    item = sentence(7, 30)
    words = item.split()
    texts = ODD + [
        (1, f"{sentence(8)} {item.upper()} {sentence(9)}"),
        (2, " ".join(words[15:] + ["and"] + words[:15])),
        (3, " ".join(words[:10])),
        (4, sentence(10)),
    ]
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "two words"), (4, "")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): (r.n_tiles, r.n_shared) for r in contaminated(table(spark, texts), benchmark).collect()}
    assert found == {(1, 1): (1, 30), (2, 1): (2, 30)}
    assert contaminated(table(spark, []), benchmark).count() == 0
    assert contaminated(table(spark, texts), benchmark.limit(0)).count() == 0


def test_license_notices(spark):
    texts = ODD + [(k, f"{sentence(k)}\n{notice}\n{sentence(k + 50)}") for k, notice in enumerate(NOTICES.values())]
    found = {r.doc_id: r.license for r in license_notices(table(spark, texts)).collect()}
    assert found == dict(enumerate(NOTICES))
    assert license_notices(table(spark, [])).count() == 0


def test_license_notices_beside_each_other(spark):
    several = [x for n in (2, 3) for x in combinations(NOTICES, n)] + [tuple(NOTICES)]
    texts = [(k, f"{sentence(k)}\n{' '.join(NOTICES[x] for x in names)}\n{sentence(k + 50)}") for k, names in enumerate(several)]
    found = defaultdict(set)
    for r in license_notices(table(spark, texts)).collect():
        found[r.doc_id].add(r.license)
    assert found == {k: set(names) for k, names in enumerate(several)}


def test_license_headers_and_full_texts(spark):
    templates = license_templates()
    texts = [(k, f"{sentence(k)}\n{text}\n{sentence(k + 50)}") for k, (_, text) in enumerate(templates)]
    found = defaultdict(set)
    for r in license_notices(table(spark, texts)).collect():
        found[r.doc_id].add(r.license)
    assert found == {k: {name} for k, (name, _) in enumerate(templates)}
    begins = {text[:40] for _, text in templates}
    assert {"Permission is hereby granted, free of ch", "This program is free software: you can r"} <= begins


def test_languages_are_told_apart_and_mixed(spark):
    # Two made-up languages with different letters.
    speak = lambda letters, seed: " ".join("".join(random.Random(seed + k).choices(letters, k=5)) for k in range(60))
    labelled = [(speak("aeiklm", k), "aa") for k in range(9)] + [(speak("orstuv", k), "bb") for k in range(9)] + [(None, "cc"), ("x", None)]
    labelled = spark.createDataFrame(labelled, "text string, lang string")
    both = speak("aeiklm", 99) + " " + speak("orstuv", 99)
    texts = ODD + [(1, speak("aeiklm", 77)), (2, speak("orstuv", 77)), (3, both), (4, "12 !?")]
    found = {r.doc_id: r for r in language_shares(table(spark, texts), labelled).collect()}
    assert (found[1].lang_pred, found[2].lang_pred) == ("aa", "bb")
    assert set(found[3].lang_shares) == {"aa", "bb"} and 0.3 < found[3].score < 0.7
    assert {found[i].lang_pred for i in (4, 100, 101, 102)} == {UNKNOWN}
    assert language_shares(table(spark, []), labelled).count() == 0
    assert {r.lang_pred for r in language_shares(table(spark, texts), labelled.limit(0)).collect()} == {UNKNOWN}


def test_language_model_prefers_what_it_has_seen(spark):
    seen = [(i, sentence(i % 5)) for i in range(20)]
    model = trained_model(table(spark, seen + ODD))
    rows = [(1, sentence(1)), (2, " ".join(reversed(sentence(1).split()))), (3, sentence(99))] + ODD
    found = {r.doc_id: r for r in scored(table(spark, rows), model).collect()}
    assert found[1].score > found[2].score > found[3].score > -1000
    assert found[1].n_tokens == found[1].n_known == 41 and found[3].n_known == 1
    assert found[100].n_tokens == found[101].n_tokens == 1
    empty = scored(table(spark, rows), trained_model(table(spark, []))).collect()
    assert {r.train_tokens for r in empty} == {0} and all(r.score <= 0 for r in empty)


def test_probabilities_after_each_context_sum_to_one(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(30)]
    seen = [(i, " ".join(rng.choices(words, range(1, 31), k=40)) + " fixed follower") for i in range(60)]
    model = trained_model(table(spark, seen))
    levels = levels_of(model)

    def after(context, word):
        ((tokens, first),) = token_hashes(pa.array([f"{context} {word}"]))
        return token_probabilities(model, levels, tokens, first)[1][-2:]

    for context in ["", "w29", "w3 w28", "w28 w29", "w29 fixed", "never fixed", "never seen"]:
        known = sum(after(context, word)[0] for word in [*words, "fixed", "follower", "unknown"])
        assert known + after("", context)[-1] == pytest.approx(1, abs=1e-5)
    assert after("w29 fixed", "unknown")[0] < 0.001
    # The word before the last one counts too.
    chained = trained_model(table(spark, [(i, "a x b" if i % 2 else "c x d") for i in range(40)]))
    found = {r.text_: r.score for r in scored(spark.createDataFrame([(t, t) for t in ("a x b", "a x d")], "text_ string, text string"), chained).collect()}
    assert found["a x b"] > found["a x d"] + 1


def test_fingerprints_tell_how_much_text_is_shared(spark):
    words = sentence(5, 300).split()
    text = " ".join(w if k % 3 else "the" for k, w in enumerate(words))
    edited = text[: len(text) * 2 // 3] + sentence(6, 100)
    prints = table(spark, [(1, text), (2, text), (3, edited), (4, text + " end"), *ODD]).select("doc_id", spots(F.col("text")).alias("spots"))
    found = {r.doc_id: set(r.spots) for r in prints.collect()}
    assert found[1] == found[2] and 0.3 < len(found[1] & found[3]) / len(found[1] | found[3]) < 0.7
    assert found[100] == found[101] == found[102] == set()
    pairs = {(r.a, r.b) for r in similar_documents(prints).collect()}
    assert pairs in ({(1, 4)}, {(4, 1)})
    same = prints.select(likeness(F.col("spots"), F.col("spots")).alias("x")).distinct().collect()
    assert [r.x for r in same] == [1.0]


def test_language_model_equals_a_plain_recount(spark):
    # Made-up texts over few words, so that pairs and triples repeat.
    rng = random.Random(11)
    seen = [(i, " ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randint(0, 30)))) for i in range(80)]
    counts = [Counter(), Counter(), Counter()]
    for _, text in seen:
        tokens = ["<", "<", *text.split(), ">"]
        for k in range(2, len(tokens)):
            for order in range(3):
                counts[order][tuple(tokens[k - order : k + 1])] += 1

    def probability(ngram):
        if len(ngram) == 1:
            types = len(counts[0])
            return (max(counts[0][ngram] - 0.75, 0) + 0.75 * types / (types + 1)) / sum(counts[0].values())
        after = [n for other, n in counts[len(ngram) - 1].items() if other[:-1] == ngram[:-1]]
        if not after:
            return probability(ngram[1:])
        return (max(counts[len(ngram) - 1][ngram] - 0.75, 0) + 0.75 * len(after) * probability(ngram[1:])) / sum(after)

    rows = seen[:20] + [(500, "a zz b"), (501, "h g f e"), (502, None)]
    expected = {}
    for i, text in rows:
        tokens = ["<", "<", *(text or "").split(), ">"]
        expected[i] = sum(math.log10(probability(tuple(tokens[k - 2 : k + 1]))) for k in range(2, len(tokens)))
    found = {r.doc_id: r.score for r in scored(table(spark, rows), trained_model(table(spark, seen))).collect()}
    assert found == pytest.approx(expected, abs=1e-6)


def test_stored_steps_leave_no_shuffle_files(spark):
    before, setting = set(shuffle_files(spark)), spark.conf.get(REMOVE_SHUFFLES, None)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    assert len(stored(counts, "counts").collect()) == 10
    # Spark removes the files without waiting for it.
    deadline = time.time() + 10
    while set(shuffle_files(spark)) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not set(shuffle_files(spark)) - before
    assert spark.conf.get(REMOVE_SHUFFLES, None) == setting
