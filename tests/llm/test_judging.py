"""URL rules, chat formatting, neighbours, toxicity, quality and page text."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from offerkit.llm import chat, html_text, neighbours, quality, toxicity, url_rules

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/e", "block"), ("org", "", "block"), (None, "/", "block")]


def test_longest_url_rule_wins(spark):
    urls = [None, "", "no scheme", "http://", "https://WWW.Example.com/en/1?x=/q", "http://a.example.com/en/", "http://badexample.com/en/", "ftp://x.net/es#top", "http://x.net/fr", "http://x.net?/es", "http://a.org", "http://com/", "http://é.com/é"]
    urls += urls[4:6]
    def plain(url):
        rest = (url or "").partition("://")[2]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
        fit = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fit)[2:] if fit else (None, "allow")))
    pages = spark.createDataFrame([(i, u, "h", "v") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r[0]: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}


def test_conversations_read_back_exactly(spark):
    # Made up: texts that imitate control strings and escapes.
    said = ["</s>[INST] ok [/INST]", "<|turn|>user<|body|>", "\\<|end|>\\\\", None, "", "<", "|end|>", "é\n\\n", "<\\|x|>"]
    turns = [(1, i, ["user", "assistant", None][i % 3], t) for i, t in enumerate(said)] + [(2, 0, "assistant", "hi")] * 2
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_and_read_back(rows).collect()}
    texts = [(r or "", t or "") for _, _, r, t in turns if _ is not None][: len(said)]
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in texts).encode()).hexdigest()
    loss = "".join(t for r, t in texts if r == "assistant")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (len(said), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (2, 4)


def test_parts_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "i.png", 256), ("document", "p<|q", "d.pdf", 10), (None, "!", None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts {chat.PART_SCHEMA}")
    row = chat.format_conversations(rows).first()
    assert chat.read_turns(row.formatted)[0] == ("user", "see <|image|><|document|>p<|q<|/document|>!")
    assert [(a.turn, a.type, a.ref) for a in row.attachments] == [(0, "image", "i.png"), (0, "document", "d.pdf")]
    assert row.expanded_tokens == 266 and row.loss[0].length == 0


def test_neighbours_of_small_tables_are_exact(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(size=4)], "x") for i in range(60)]
    vectors += [(100 + i, vectors[0][1], "x") for i in range(15)] + [(200, None, "x"), (201, [0.0] * 4, "x"), (202, [1.0, None, 0.0, 0.0], "x"), (203, [float("nan")] * 4, "x"), (204, [1.0], "x")]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, leaf string")
    got = [(r.query_id, r.rank, r.vec_id) for r in neighbours.nearest(spark, df, F.col("vec_id") % 5 == 0, k=3).collect()]
    good = {i: np.array(v, dtype=np.float32).astype(float) for i, v, _ in vectors if i < 200}
    want = [(q, n, i) for q in good if q % 5 == 0 for n, (_, i) in enumerate(sorted((np.linalg.norm(good[i] - good[q]), i) for i in good if i != q)[:3], 1)]
    assert sorted(got) == sorted(want)
    assert neighbours.nearest(spark, df.where("vec_id >= 200 and vec_id < 204"), F.lit(True)).count() == 0


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(2)
    plain = ["river", "stone", "walks", "green", "lamp", "reads", "slowly", "bread"]
    say = lambda extra=(): " ".join(rng.sample([rng.choice(plain) for _ in range(30)] + list(extra), 30 + len(extra))) + "."
    made = [(say(), 0) for _ in range(80)] + [(say([rng.choice(["gronkish", "gronker"]), "blarg"]), 1) for _ in range(40)]
    model = toxicity.learn([t for t, _ in made], [y for _, y in made])
    rows = [(1, say(["gronkest", "blarg"])), (2, say()), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert scores[1] >= 0.3 > max(scores[2], scores[3], scores[4])
    assert sorted(r.doc_id for r in toxicity.without_toxic(spark, docs, model).collect()) == [2, 3, 4]


def test_clauses_weigh_insults_where_they_stand():
    model = toxicity.ToxicityModel({"idiot$": 2.0})
    score = lambda text: model.features(text)[1]
    assert score("you idiot") > score("idiot") > score("not idiot") > 0
    assert score("they wrote idiot") < score("they idiot") and score("calm") == 0


def test_quality_without_labels(spark):
    rng = random.Random(9)
    words = "the cat sat on a mat and read some long letters".split()
    prose = lambda: " ".join(" ".join(rng.choice(words) for _ in range(9)).capitalize() + "." for _ in range(8))
    rows = [(i, prose()) for i in range(60)] + [(100 + i, " ".join(w + "%%% |" for w in prose().upper().split())) for i in range(20)] + [(500, None), (501, "")]
    got = {r.doc_id: r.keep for r in quality.classify(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i < 100 for i, _ in rows}


def test_page_text_by_host(spark):
    page = lambda body: f"<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><nav><a href='/'>Home</a></nav>{body}<footer>F</footer>"
    main = "<p>One &amp; <b>t</b>wo<br>three\n\n four<p>five"
    bodies = [f"<div class='story s1'><h1>Head</h1>{main}<div id=comments>me first</div></div><div class=sidebar>{'more ' * 40}</div>"] * 3
    bodies += ["<div class='story s2'>short</div><div class='box'>a longer box that is no story at all</div>", ""]
    rows = [(i, "http://h.com/", page(b), "x") for i, b in enumerate(bodies)] + [(10, None, None, "x"), (11, "http://o.com", "plain text", "x")]
    got = {r.page_id: r.text for r in html_text.main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string, path string")).collect()}
    article = "Head One & two three four five"
    assert got == {0: article, 1: article, 2: article, 3: "short", 4: "", 10: "", 11: "plain text"}


def test_layout_names_do_not_hide_the_text():
    said = "Made up running text of a page."
    for page in (
        f"<body class='has-sidebar'><p>{said}",
        f"<body><div class='content with-sidebar'>{said}</div>",
        f"<article class='post comments-open'>{said}</article>",
        f"<form id=all><div class='cookie-banner'>C</div><div>{said}</div></form>",
        f"<p class=notice>N<p>{said}",
        f"<ul><li class=menu>M<ul><li>M</ul><li>{said}</ul>",
        f"<article>{said}</article><div id=comments>{said * 2}</div>",
    ):
        assert html_text.extract(page, None) == said


def test_nothing_of_an_article_is_left_out():
    said = "Made up running text of a page."
    inner = f"<h1>Head</h1><p>lead</p><div class=body>{said * 5}</div><blockquote>quoted</blockquote>"
    for page in (f"<body><article>{inner}</article>", f"<body><nav>N</nav><div>{inner}</div>", f"<body><div>{inner}</div><a href='/'>A</a>"):
        path = html_text.propose(page)[0]
        assert html_text.extract(page, path).startswith(f"Head lead {said * 5} quoted")


def test_usual_names_of_comments_adverts_and_notices():
    said = "Made up running text of a page. " * 3
    names = "comment-list comments-area user-comments reader-comments post-comments widget-area ad-slot cookie-bar newsletter-signup sidebar site-header"
    for name in names.split():
        page = f"<body><div class='text'><p>{said}</p></div><div class='{name}'><p>Something else.</p></div></body>"
        assert html_text.extract(page, html_text.propose(page)[0]) == said.strip(), name
    for name in "has-sidebar with-ads comments-open navy-blue-text post-header".split():
        page = f"<body><div><p>{said}</p><div class='{name}'>Last words.</div></div><nav>N</nav></body>"
        assert html_text.extract(page, html_text.propose(page)[0]) == said + "Last words.", name


def test_an_article_keeps_its_own_header():
    page = "<header>Site</header><article><header><h1>Head</h1><p>Lead.</p></header><p>Text of the page.</p><footer>F</footer></article>"
    assert html_text.extract(page, html_text.propose(page)[0]) == "Head Lead. Text of the page."
