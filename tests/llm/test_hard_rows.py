"""Rows that are hard for the corpus operators: repetitive, very short, mixed or colliding texts. All are made up."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from moradia.llm.bpe import PATTERN, encoded, default_vocabulary, read_ranks
from moradia.llm.contamination import contaminated, tiles
from moradia.llm.language import UNKNOWN, language_shares


def plain_tiles(doc, item, shortest):
    """Greedy string tiling, comparing word by word."""
    marked_doc, marked_item, found = set(), set(), []
    while True:
        best, places = 0, []
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] and i + n not in marked_doc and j + n not in marked_item:
                    n += 1
                if n > best:
                    best, places = n, []
                if n == best:
                    places.append((i, j))
        if best < min(shortest, len(item)) or not best:
            return found
        for i, j in places:
            if not marked_doc & set(range(i, i + best)) and not marked_item & set(range(j, j + best)):
                marked_doc |= set(range(i, i + best))
                marked_item |= set(range(j, j + best))
                found.append(best)


def test_tiles_equal_comparing_word_by_word():
    rng = random.Random(1)
    for _ in range(150):
        doc, item = (np.array([rng.randint(1, 3) for _ in range(rng.randint(1, 30))], dtype=np.uint64) for _ in "ab")
        assert tiles(doc, item, 3) == plain_tiles(doc.tolist(), item.tolist(), 3)


def test_repetitive_texts_are_tiled_in_time():
    start = time.time()
    assert tiles(np.ones(1_000_000, dtype=np.uint64), np.ones(800, dtype=np.uint64), 5) == [800]
    assert time.time() - start < 60


def contamination(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    return {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}


def test_short_items_are_found_within_longer_texts(spark):
    texts = ["so alpha beta gamma delta it is", "alpha beta gamma", "gamma delta alpha beta", "Alpha beta gamma delta", "one alpha two", None]
    assert contamination(spark, texts, ["alpha beta gamma delta", "two", ""]) == {(0, 0), (3, 0), (4, 1)}


def test_contamination_equals_tiling_all_pairs(spark):
    rng = random.Random(4)
    stock = "as everybody in this business knows very well".split()
    items = [stock * (k % 3 == 0) + [f"w{rng.randrange(60)}" for _ in range(rng.randint(3, 40))] for k in range(25)]
    texts = []
    for k in range(60):
        item = items[k % 25]
        cut = rng.randrange(len(item))
        texts.append(["x", *item[cut:], "y", *stock, *item[: cut - rng.choice([0, 0, 4, 9])]])
    number = {}
    code = lambda words: np.array([number.setdefault(w, len(number) + 1) for w in words], dtype=np.uint64)
    expected = {
        (i, j) for i, text in enumerate(texts) for j, item in enumerate(items)
        if sum(plain_tiles(code(text).tolist(), code(item).tolist(), 5)) >= 0.8 * len(item)
    }
    assert 20 < len(expected) and contamination(spark, map(" ".join, texts), map(" ".join, items)) == expected


def test_four_languages_in_one_document(spark):
    speak = lambda letters, seed: " ".join("".join(random.Random(seed + k).choices(letters, k=5)) for k in range(80))
    alphabets = {"aa": "aeiklm", "bb": "orstuv", "cc": "bcdfgh", "dd": "jnpqwx"}
    labelled = [(speak(letters, 100 * k), lang) for lang, letters in alphabets.items() for k in range(9)]
    mixed = " ".join(speak(letters, 7) for letters in alphabets.values())
    texts = spark.createDataFrame([(1, mixed), (2, "½ ² Ⅷ"), (3, speak("aeiklm", 7))], "doc_id int, text string")
    found = {r.doc_id: r for r in language_shares(texts, spark.createDataFrame(labelled, "text string, lang string")).collect()}
    assert set(found[1].lang_shares) == set(alphabets) and all(0.15 < x < 0.35 for x in found[1].lang_shares.values())
    assert (found[2].lang_pred, found[2].score, found[3].lang_pred) == (UNKNOWN, 0.0, "aa")


def test_words_with_equal_hashes_keep_their_own_tokens(spark):
    tiktoken = pytest.importorskip("tiktoken")
    # The Thue-Morse word and its complement agree in every polynomial hash modulo a power of two.
    word = "".join("ab"[bin(k).count("1") % 2] for k in range(2048))
    texts = [word, word.translate(str.maketrans("ab", "ba")), f"{word} {word.translate(str.maketrans('ab', 'ba'))} end"]
    ranks = read_ranks(default_vocabulary())
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    for r in encoded(docs, ranks).collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id])


def test_documents_of_boilerplate_alone_leave_the_pipeline(spark):
    from corpus_pipeline import shared_lines

    line = "this made-up line stands in very many documents of the corpus"
    rows = [(i, f"{line}\n\n \t\n{line}" if i < 6 else f"{line}\nown text {i}", "en", None, 1) for i in range(9)] + [(20, "", "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    assert sorted(r.doc_id for r in shared_lines(spark, docs, "").collect()) == [6, 7, 8, 20]
