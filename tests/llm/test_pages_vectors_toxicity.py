"""Main text, nearest neighbours and toxicity on small tables made up for these tests."""

import random

import numpy as np
from samples import data_folder, read_rows, write_table

from wardbook.llm import neighbours, templates, toxicity


def test_main_text(spark):
    frame = "<html><head><title>T</title></head><body><nav><ul><li>Home</li></ul></nav><div class='ad'>Buy</div>{}<footer>End</footer></body></html>"
    pages = [
        (1, "http://a.example/1", frame.format("<article><h1>One &amp; two</h1><p>Some <b>bold</b>\n text.<p>More</article>")),
        (2, "http://a.example/2", frame.format("<article><p>x</p><div class='comments'>Nice!</div><form>Name</form></article>")),
        (3, None, None),
        (4, "http://b.example/", ""),
        (4, "http://b.example/", ""),
    ]
    found = templates.extract_main_text(spark.createDataFrame(pages, "id long, link string, body string"), "id", "link", "body")
    assert sorted((r["id"], r["text"]) for r in found.collect()) == [(1, "One & two\n\nSome bold text.\n\nMore"), (2, "x"), (3, ""), (4, ""), (4, "")]


def test_main_text_of_several_slots_and_in_wrappers(spark):
    """Made-up sites: three slots without an article element, and articles inside elements whose names look like something else."""
    slots = "<body><div class=top>Welcome</div><div class=intro>In {0}</div><div class=body><p>Body {0}</div><div class=summary>Sum {0}</div><div class=comments>Me {0}</div></body>"
    wrapped = "<div class='content has-sidebar'><article><p>Text {0}<section id=discussion>Talk {0}</section></article><div class=sidebar>Old {0}</div></div>"
    form = "<form><nav>Home {0}</nav><div class=story>Story {0}</div></form>"
    pages = [(10 * i + n, f"http://{i}.example/{n}", page.format(n)) for i, page in enumerate([slots, wrapped, form]) for n in range(3)]
    found = templates.extract_main_text(spark.createDataFrame(pages, "id long, link string, body string"), "id", "link", "body")
    texts = {r["id"]: r["text"] for r in found.collect()}
    assert (texts[1], texts[11], texts[21]) == ("In 1\n\nBody 1\n\nSum 1", "Text 1\n\nTalk 1", "Story 1")


def test_neighbours(spark, scratch):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=8).astype(np.float32).tolist() for _ in range(900)]
    vectors[5], vectors[6], vectors[7], vectors[8] = None, [0.0] * 8, [float("nan")] * 8, [None] * 8
    vectors[300] = vectors[200]
    folder = write_table(spark, scratch, "embeddings", list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {}
    for row in neighbours.search_embeddings(spark, folder).collect():
        found.setdefault(row["query_id"], {})[row["rank"]] = (row["score"], row["vec_id"])
    usable = [i for i in range(900) if i not in (5, 6, 7, 8)]
    table, hits = np.array([vectors[i] for i in usable], float), 0
    for query in range(0, 900, 100):
        gaps = np.sqrt(((table - np.array(vectors[query], float)) ** 2).sum(axis=1))
        best = sorted((g, i) for g, i in zip(gaps.tolist(), usable, strict=True) if i != query)[:10]
        got = [found[query][rank] for rank in range(1, 11)]
        assert got == sorted(got)
        hits += len({i for _, i in got} & {i for _, i in best})
    assert hits >= 0.9 * 90
    assert found[200][1] == (0.0, 300)


def test_toxicity_learns_words(spark, scratch):
    """Invented insults; altered ones score higher than clean texts."""
    rng = random.Random(1)
    text = lambda: " ".join("".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8))) for _ in range(30))
    docs = [(i, f"{text()}. You {rng.choice(['blockhead', 'dimwit'])} {text()}" if i % 4 == 0 else text()) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "you b-lockhead, you")]
    write_table(spark, scratch, "documents", docs, "doc_id long, text string")
    write_table(spark, scratch, "labels", [(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_documents(spark, scratch).collect()}
    assert len(found) == len(docs)
    held = [i for i in range(400) if found[i]["held_out"]]
    assert np.mean([found[i]["predicted"] == (i % 4 == 0) for i in held]) > 0.95
    assert found[1000]["score"] == found[1001]["score"] < 0.2 < found[1002]["score"]


def test_insults_whose_beginning_clean_texts_have_too():
    """Invented words: an eighth of the clean texts have one like the insults, toxic ones have several."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8)))

    def text(insults: int) -> bytes:
        words = [word() for _ in range(90)] + ["blockhe" + word() for _ in range(insults)]
        rng.shuffle(words)
        return " ".join(words).encode()

    some = lambda: ([text(rng.randint(2, 5)) for _ in range(80)], [text(i % 8 == 0) for i in range(400)])
    model, (toxic, clean) = toxicity.train(*some()), some()
    assert (model.score(toxic) >= 0.7).mean() > 0.9
    assert (model.score(clean) >= 0.7).mean() < 0.02


def test_every_document_is_scored(spark):
    rows = read_rows(data_folder("odd"), "documents")
    scored = toxicity.score_documents(spark, data_folder("odd")).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
