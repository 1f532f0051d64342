"""Exact duplicates, filter interactions and vector codes against plain versions, on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from moradia.llm.digest_runs import EXACT_DUPLICATES_SQL, exact_duplicate_report, exact_duplicates
from moradia.llm.filter_audit import filter_interactions
from moradia.llm.vector_codes import vector_codes

ODD = [(900, None), (901, ""), (902, ""), (903, "x" * 60_000), (904, "x" * 60_000), (905, " \n"), (906, "\n ")]


def documents_table(spark, texts, parts=8):
    # The extra columns have names that the operators use themselves.
    schema = "doc_id bigint, text string, lang string, run string, keep_id int, hash int, part int, n int"
    rows = [(i, t, lang, "r", 1, 2, 3, 4) for i, t, lang in texts]
    return spark.createDataFrame(rows, schema).repartition(parts)


@pytest.mark.parametrize("ways", [2, 16])
def test_one_of_equal_texts_stays(spark, ways):
    rng = random.Random(ways)
    texts = [(i, rng.choice(["same", "Same", "same ", f"own {i}", "twin" + str(i % 7)]), "a") for i in range(400)]
    texts += [(i, t, "a") for i, t in ODD]
    expected = defaultdict(list)
    for i, t, _ in texts:
        expected[t or ""].append(i)
    found = exact_duplicates(documents_table(spark, texts, 37), ways).collect()
    assert len(found) == len(texts)
    by_id = {i: t or "" for i, t, _ in texts}
    for r in found:
        group = expected[by_id[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256(by_id[r.doc_id].encode()).hexdigest()


def test_exact_duplicates_equal_their_sql(spark, data_dir):
    found = exact_duplicate_report(spark, f"{data_dir}/odd").collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/odd/documents.parquet')")
    assert sorted(map(tuple, found)) == sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())


def test_one_of_repeated_and_nameless_rows_stays(spark):
    rows = [(5, "a", None), (5, "a", None), (None, "a", None), (None, "b", None), (None, "b", None)]
    found = exact_duplicates(documents_table(spark, rows)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == Counter(
        [(5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False), (None, None, 2, True), (None, None, 2, False)]
    )
    assert exact_duplicates(documents_table(spark, [])).count() == 0


def plain_interactions(texts, labels):
    """Runs the filters over the documents in every order, one document at a time."""
    failures = {}
    for i, text, lang in texts:
        text = text or ""
        words = [w for w in re.split(r"[ \t\n\v\f\r]+", text) if w]
        failed = {"A"} if len(words) < 100 else set()
        failed |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
        failed |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        failed |= {"E"} if any(j < i and (t or "") == text for j, t, _ in texts) else set()
        failures[i] = (lang or "", failed)
    counts, shapley = Counter(), Counter()
    for order in map("".join, permutations("ABCDE")):
        for i, (part, failed) in failures.items():
            gone = False
            for step, letter in enumerate(order, 1):
                place = part, order, step
                if letter in failed:
                    counts[(*place, "redundant" if gone else "removed")] += 1
                    counts[(*place, "unique_fails")] += failed == {letter}
                    if not gone:
                        shapley[part, letter] += 1
                        counts[(*place, "good_lost")] += labels.get(i, (0, 0))[0] == 1
                        counts[(*place, "toxic_lost")] += labels.get(i, (0, 0))[1] == 1
                    gone = True
                counts[(*place, "kept")] += not gone
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {
        (part, order, step): (*(counts[part, order, step, n] for n in names), shapley[part, letter])
        for part in {p for p, _ in failures.values()}
        for order in map("".join, permutations("ABCDE"))
        for step, letter in enumerate(order, 1)
    }


def test_filter_interactions_equal_running_every_order(spark):
    rng = random.Random(1)
    texts = [(i, t, "odd") for i, t in ODD]
    for i in range(150):
        vocabulary = [f"w{k}" for k in range(rng.choice([20, 3000]))] + rng.choice([[], ["SHOUT"] * 900, ["5%"]])
        texts.append((i, "\t ".join(rng.choices(vocabulary, k=rng.choice([99, 100, 130]))), rng.choice(["a", "b", None])))
    texts += [(200 + i, rng.choice(texts)[1], "a") for i in range(60)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 260, 2)}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id bigint, quality int, toxic int")
    found = filter_interactions(documents_table(spark, texts), marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain_interactions(texts, labels)
    assert filter_interactions(documents_table(spark, []), marks).count() == 0


def plain_codes(rows, width):
    """Every distance computed, in Python integers."""
    kept = []
    for i, vector, label in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(4096 * x) for x in vector] + [0] * (8 * width - len(vector))
            kept.append((i, label, [whole[k * width : (k + 1) * width] for k in range(8)]))
    books = [[parts[k] for _, _, parts in sorted(kept)[:16]] for k in range(8)]

    def nearest(part, k):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[k]))

    for _ in range(6):
        for k in range(8):
            groups = defaultdict(list)
            for _, _, parts in kept:
                groups[nearest(parts[k], k)[1]].append(parts[k])
            books[k] = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if e in groups else old for e, old in enumerate(books[k])]
    found = {i: [nearest(parts[k], k) for k in range(8)] for i, _, parts in kept}
    total = Counter()
    for i, label, _ in kept:
        total[label] += sum(d for d, _ in found[i])
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {
        i: ("".join(f"{e:02x}" for _, e in found[i]), sum(d for d, _ in found[i]), total[label], digest) for i, label, _ in kept
    }


@pytest.mark.parametrize("n, length", [(300, 32), (5, 32), (200, 20)])
def test_vector_codes_equal_computing_every_distance(spark, n, length):
    rng = random.Random(n + length)
    # Coarse values give many ties; all vectors of one group are equal.
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25]) if i % 3 else rng.gauss(0, 1) for _ in range(length)], rng.choice([1, 2, None])) for i in range(n)]
    rows += [(1000 + k, [0.5] * length, 7) for k in range(30 if n > 16 else 0)]
    rows += [(2000, None, 1), (2001, [None] + [0.1] * (length - 1), 1), (2002, [float("nan")] * length, 1), (2003, [float("inf")] * length, 1)]
    rows += [(2004, [0.3] * (length - 3), 9), (2005, [], None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, code string")
    exact = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    found = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in vector_codes(table).collect()}
    assert found == plain_codes(exact, -(-length // 8))


def test_no_vectors_give_no_codes(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id bigint, embedding array<float>, label int")
    assert vector_codes(table).count() == vector_codes(table.where(F.lit(False))).count() == 0
