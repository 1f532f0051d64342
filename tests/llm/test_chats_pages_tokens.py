"""Chat formatting, page texts, tokens and the pipeline, on made-up rows."""

import hashlib
import os
import random
import time
import tracemalloc

import pyarrow as pa
import pytest

from moradia.llm.bpe import PATTERN, decoded, default_vocabulary, encoded, encoded_and_decoded, read_ranks, token_digests
from moradia.llm.chat import conversation_digests, format_reply_trees
from moradia.llm.html_text import article_texts, main_texts, page_tree, trained_potentials

MESSAGES = "message_id int, parent_id int, role string, text string, score double, leaf_id int"
TURNS = "conv_id bigint, turn int, role string, text string"


def test_best_branches_of_reply_trees(spark):
    # Invented messages: 1 has the replies 2 and 3, and 2 the replies 4 and 5; 7 and 8 reply to each other.
    rows = [
        (1, None, "user", "a </turn> b", 0.0, 0),
        (2, 1, "assistant", "<\\turn", 1.0, 0),
        (3, 1, "assistant", "c", 5.0, 0),
        (4, 2, "user", None, 9.0, 0),
        (5, 2, None, "d", None, 0),
        (6, 99, "assistant", "", 1.0, 0),
        (7, 8, "user", "e", 1.0, 0),
        (8, 7, "user", "f", 1.0, 0),
        (None, 1, "user", "g", 1.0, 0),
    ]
    found = format_reply_trees(spark.createDataFrame(rows + rows[:2], MESSAGES), branches=2)
    found = {(r.root_id, r.branch_rank): r for r in found.collect()}
    assert {k: r.leaf_id for k, r in found.items()} == {(1, 1): 4, (1, 2): 3, (6, 1): 6}
    best = found[1, 1]
    assert best.formatted == "<turn user>a <\\/turn> b</turn>\n<turn assistant><\\\\turn</turn>\n<turn user></turn>\n"
    assert [best.formatted[s.start : s.start + s.length] for s in best.loss_spans] == ["<\\\\turn"]
    assert format_reply_trees(spark.createDataFrame([], MESSAGES)).count() == 0


def test_conversations_are_read_back_exactly(spark):
    rng = random.Random(1)
    parts = ["<", "\\", "/turn", "turn", ">", "</turn>", "\n", "é😀", " "]  # made-up texts full of control strings
    talks = {i: [(rng.choice(["user", "assistant"]), "".join(rng.choices(parts, k=9))) for _ in range(i % 11 + 1)] for i in range(60)}
    rows = [(i, k, role, text) for i, talk in talks.items() for k, (role, text) in enumerate(talk)]
    for r in conversation_digests(spark.createDataFrame(rows, TURNS)).collect():
        told = "".join(f"{role}\n{text}\n" for role, text in talks[r.conv_id])
        loss = "".join(text for role, text in talks[r.conv_id] if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_page_texts(spark):
    # Invented pages; the last ones do not mark their article.
    words = lambda n: " ".join(["Some words &amp; more."] * n)
    page = lambda body: f"<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav>{body}<footer>&copy; me</footer></body></html>"
    marked = [page(f"<div class=ad>Buy</div><article><h1>Title {k}</h1><p>{words(k + 1)}<br><p><b>x</b>y\n z</article>") for k in range(30)]
    plain = page(f'<div class="content"><p>{words(9)}</p><p>{words(8)}</p></div><div class="comments"><p>{words(7)}</p></div>')
    rows = [(k, h, 0) for k, h in enumerate([*marked, plain, None, "", "<p", "no markup"])]
    pages = spark.createDataFrame(rows, "page_id int, html string, n_chars int")
    found = {r.page_id: r.text for r in main_texts(pages, trained_potentials(pages)).collect()}
    clean = lambda n: words(n).replace("&amp;", "&")
    for k in range(30):
        assert found[k] == f"Title {k}\n\n{clean(k + 1)}\n\nxy z"
    assert found[30] == f"{clean(9)}\n\n{clean(8)}"
    assert found[31] == found[32] == ""
    assert main_texts(pages.limit(0), trained_potentials(pages.limit(0))).count() == 0


@pytest.mark.parametrize(
    "inside, texts",
    [
        ("<ul><li>One item<li>second</li></ul>", ["One item", "second"]),
        ("<ul><li><a href=x>A link</a> with words</li></ul>", ["A link with words"]),
        ('<h2 id="related-work">Related work</h2><p>There is some of it.</p>', ["Related work", "There is some of it."]),
        ("<table><tr><td>12<td>x</tr></table><blockquote>A quote</blockquote>", ["12", "x", "A quote"]),
        ('<p title="5" tall">A stray quote</p>', ["A stray quote"]),
    ],
)
@pytest.mark.parametrize("frame", ["<article>{}</article>", '<div class="content">{}</div>'])
def test_articles_keep_their_lists_headings_and_tables(spark, frame, inside, texts):
    # Invented pages: those that train the model have lists in their menus only.
    menu = "<nav><ul><li><a href=x>Menu</a></li><li><a href=y>More</a></li></ul></nav>"
    around = "<div class=comments><ul><li>A reader says a lot about it here.</li></ul></div><aside><p>Read this one next, too.</p></aside>"
    words = " ".join(["Some words and more."] * 5)
    page = f"<body>{menu}{{}}{around}<footer>me</footer>"
    marked = [page.format(f"<article><h1>Title {k}</h1><p>{words}</p><p>{words}</p></article>") for k in range(40)]
    potentials = trained_potentials(spark.createDataFrame([(h,) for h in marked], "html string"))
    found = article_texts(page_tree(page.format(frame.format(f"<h1>Title</h1><p>{words}</p>{inside}<p>{words}</p>"))), potentials)
    assert found == ["Title", words, *texts, words]


@pytest.mark.parametrize("tag", ["<a ", "<svg>", "<script>", '<p x="', "<!-- ", "<div>", "<a x='\">", "</p>", "<button>"])
def test_long_runs_of_unclosed_tags_take_linear_time(tag):
    start = time.time()
    page_tree(tag * (1_000_000 // len(tag)))
    assert time.time() - start < 20


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<html><head><title>t</title><meta charset=x><body><p>a</p><p>b</p></html>", ["a", "b"]),
        ("<head><title>t</title><style>x</style><h1>a</h1><p>b", ["a", "b"]),
        ("<article><p>a</p><iframe src=x /><p>b</p><svg/><p>c</p></article>", ["a", "b", "c"]),
        ("<article><p>a</p><div><button>x</div><p>b</p></article><p>c", ["a", "b", "c"]),
        ("<p>a <span><select><option>x</span> b</p><p>c", ["a b", "c"]),
        ("<p>a <iframe src=x> x</p><p>b</p><iframe>x</iframe><p>c", ["a", "b", "c"]),
        ("<p>a</p><div><svg><path/></div><p>b</p><svg><svg>x</svg>x</svg><p>c", ["a", "b", "c"]),
        ("<p>a<button><div>x</div></button> b<script>'<script>' + '<p>'</script> c<noscript><p>x</p></noscript> d", ["a b c d"]),
        ("<div>a<script>x</div><p>b</p><textarea>x<p>b", ["a", "b", "b"]),
    ],
)
def test_dropped_elements_end_with_their_parent(page, texts):
    assert [text for _, _, text in page_tree(page) if text] == texts


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(default_vocabulary())


def test_token_ids_equal_the_tiktoken_library(spark, ranks):
    tiktoken = pytest.importorskip("tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = [None, "", " ", "it's we'll 's !'s I'D don't'", "²½ Ⅷ 三 12a", "a" * 5000, "日本語" * 50]
    texts += ["".join(rng.choices(" \n\t'stredlvm!?aé1²　\xa0😀", k=rng.randint(1, 50))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    rows = decoded(encoded(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.ids, bytes(r.decoded)) == (library.encode_ordinary(text), text.encode())
    assert encoded(docs.limit(0), ranks).count() == 0


def test_tokens_are_decoded_where_they_are_encoded(spark, ranks):
    texts = [None, "", "it's 12 ", "日本語 " * 50]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts * 2)], "doc_id int, text string, decoded string")
    rows = encoded_and_decoded(docs, ranks)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, decoded(encoded(docs, ranks), ranks).collect()))
    # Each such step has a Python worker of its own in every running task.
    plan = token_digests(docs.drop("decoded"), ranks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_documents_without_any_known_language_stay(spark):
    from corpus_pipeline import known_language

    rows = [(1, "some words", None, None, 10), (2, "123 !", None, None, 5), (3, None, None, None, 0), (4, "", None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    assert [(r.doc_id, r.text, r.lang) for r in known_language(spark, docs, "").collect()] == [(1, "some words", None)]


def test_pipeline_keeps_clean_documents(spark, ranks, scratch):
    import corpus_pipeline

    speak = lambda seed, n=60: " ".join("".join(random.Random(seed * 1000 + k).choices("abcdefgh", k=5)) for k in range(n))
    texts = {i: speak(i) for i in range(20)} | {20: speak(3) + " end", 21: None, 22: "", 23: "123", 24: speak(50) + " " + speak(99, 30)}
    rows = [(i, t, "en" if i % 2 else None, None, len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, speak(99, 30))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == list(range(20))
