"""Embedding links against brute force, and page texts of known pages."""

import time

import numpy as np
import pytest

from tradeflow.llm.embedding_links import PROBES, cell_codes, fineness, first_common, linked_embeddings, sign_codes
from tradeflow.llm.lattice import NEIGHBOURS, nearest_points
from tradeflow.llm.page_nodes import read_page
from tradeflow.llm.page_texts import extract_texts, page_model, page_texts


def test_nearest_lattice_points():
    assert len(NEIGHBOURS) == 240 and np.allclose((NEIGHBOURS**2).sum(axis=1), 2)
    x = np.random.default_rng(1).normal(size=(200, 8)) * 2
    near = nearest_points(x)
    assert (near.sum(axis=1) % 2 == 0).all()
    others = ((x[:, None] - near[:, None] - NEIGHBOURS)**2).sum(axis=2).min(axis=1)
    assert (((x - near)**2).sum(axis=1) <= others + 1e-9).all()


def test_embedding_links_match_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(30, 16))
    vectors = np.concatenate([centres, centres[:10].repeat(6, axis=0) + random.normal(0, 0.12, (60, 16)), centres[:3]])
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(len(vectors) + k, v, 0) for k, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in linked_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, rep int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    got = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (got <= near.sum(axis=1)).all() and got.sum() >= 0.95 * near.sum()
    group = np.arange(len(vectors))
    while (lower := np.minimum(group, np.where(near, group, len(group)).min(axis=1))).tolist() != group.tolist():
        group = lower
    assert np.mean([found[i]["component_id"] == g for i, g in enumerate(group)]) >= 0.95
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())
    assert all((found[len(vectors) + k]["n_links"], found[len(vectors) + k]["kept"]) == (0, True) for k in range(len(odd)))
    assert linked_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_first_common_cells_of_many_pairs():
    random = np.random.default_rng(3)
    tables = 3
    cells = random.integers(0, 9, (50, tables, 1 + PROBES)) + 10 * np.arange(tables)[:, None]
    cells[:, -1, -1] = 99  # every pair meets in the last table at least
    a, b = np.triu_indices(50, 1)
    expected = [next(c for own, other in zip(cells[i], cells[j], strict=True) for c in own if c in other)
                for i, j in zip(a, b, strict=True)]
    assert first_common(cells.reshape(50, -1), a, b).tolist() == expected


def test_large_group_counts_every_link_once(spark):
    random = np.random.default_rng(4)
    vectors = 1 + random.normal(0, 0.01, (300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (None, vectors[1].tolist())]
    found = linked_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    # The 301 rows with an id are all linked; the one without links with nothing.
    assert sorted((r["vec_id"] is None, r["n_links"], r["component_id"], r["kept"]) for r in found if r["vec_id"] != 0) == [
        (False, 300, 0, False)] * 299 + [(True, 0, None, True)]
    assert [(r["n_links"], r["kept"]) for r in found if r["vec_id"] == 0] == [(300, True)] * 2


def test_vectors_meet_few_others_at_any_size():
    random = np.random.default_rng(5)
    for n in (10_000, 40_000):
        x = random.normal(size=(n, 96))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        codes = cell_codes(x, *fineness(n))
        _, sizes = np.unique(codes, return_counts=True)
        assert 20 < (sizes * (sizes - 1)).sum() / n < 130
        # Partners at a cosine of 0.9 exactly.
        other = random.normal(size=(2000, 96))
        other -= (other * x[:2000]).sum(axis=1, keepdims=True) * x[:2000]
        near = 0.9 * x[:2000] + np.sqrt(0.19) * other / np.linalg.norm(other, axis=1, keepdims=True)
        met = (codes[:2000, :, None] == cell_codes(near, *fineness(n))[:, None]).any(axis=(1, 2))
        signs = np.bitwise_count((sign_codes(x[:2000]) ^ sign_codes(near)).view(np.uint64)).sum(axis=1)
        assert met.mean() > 0.95 and signs.max() <= 38


PROSE = "The river rose, and the old mill stood still. Nobody came for days. "
PAGES = [
    (f"<nav><a href=x>Home</a><a href=y>News</a></nav><article><h1>A mill &amp; a river</h1><p>{PROSE * 3}"
     f"<p>{PROSE}<b>bo</b>ld</article><footer>&copy; 2024</footer>", f"A mill & a river {PROSE * 4}bold"),
    (f"<div class=header>Daily</div><div class='content'><h1>Mill</h1><p>{PROSE * 2}</p><div class=ad>Buy now.</div>"
     f"<p>{PROSE * 2}</p></div><div id=comments><p>{PROSE}</p></div>", f"Mill {PROSE * 4}"),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_article_without_its_surroundings(html, text):
    assert extract_texts([f"<html><head><title>T</title></head><body>{html}</body></html>"], page_model()) == [text.strip()]


ARTICLE = f"<article><h1>Mill</h1><p>{PROSE * 3}</p>%s<p>{PROSE * 2}</p></article>"
# Made up for the test: pages with missing end tags, and with text that looks like tags.
WHOLE = [
    "<html><head><title>T</title></head><body>" + ARTICLE % "<script>for(i=0;i<n;i++)f(i)</script>",
    "<html><head><title>T</title></head><body>" + ARTICLE % "<style>a:after{content:'<b'}</style><textarea>a <b</textarea>",
    "<html><head><script>if(a<b)c='\"'</script>\n<title>1 <2</title></head><body>" + ARTICLE % "",
    "<html><head>\n<meta charset=utf-8>\n<title>T</title>\n" + ARTICLE % "",
    "<html><head><noscript><link href=x></head><body>" + ARTICLE % "",
    "<html><head><title>T<body>" + ARTICLE % "",
]


@pytest.mark.parametrize("html", WHOLE)
def test_skipped_elements_end(html):
    assert extract_texts([html], page_model()) == [f"Mill {(PROSE * 5).strip()}"]


def test_formulas_stay_in_their_sentence():
    formula = "<math><mrow><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mspace width=1em /><mn>4</mn></mrow></math>"
    html = f"<html><body><article><h1>Mill</h1><p>{PROSE * 3}If {formula}, stop.</p><p>{PROSE * 2}</p></article>"
    assert extract_texts([html], page_model()) == [f"Mill {PROSE * 3}If x2=4, stop. {(PROSE * 2).strip()}"]


# Made up for the test: what stands inside an article, and what is left of it.
INSIDE = [
    ("<p>The <span class=author>Anna Berg</span> wrote <b class='widget meta'>this</b>.</p>", "The Anna Berg wrote this."),
    ("<h2><a href=/x>The river and the mill</a></h2>", "The river and the mill"),
    ("<p><a href=/x>All about the old mill, the river and its people.</a></p>", "All about the old mill, the river and its people."),
    ("<p><a title=Bob's href=/b>Bob</a> and <a title=Ann's>Ann</a> left.</p>", "Bob and Ann left."),
    ("<button>Share<p>The mill was sold in spring, and nobody knew why.</p>", "The mill was sold in spring, and nobody knew why."),
    ("<div><select><option>One<option>Two</div><p>The mill was sold in spring, and nobody knew why.</p>",
     "The mill was sold in spring, and nobody knew why."),
    ("<button><div>Share</div></button><textarea>a </p> b</textarea>", ""),
    ("<p>See <svg viewBox='0 0 9 9'><path d='M0'/><text>north</text><text>south</text></svg></p>", "See north south"),
    ("<p>A film: <object data=x.swf><param name=a>no player, no film</object>.</p>", "A film: no player, no film."),
    ("<script src=/js/>var a=1;</script>", ""),
    ("<p>If a <b and b < c, then a < c.</p>", "If a <b and b < c, then a < c."),
]


@pytest.mark.parametrize("inner, text", INSIDE)
def test_article_text_stays_whole(inner, text):
    whole = f"Mill {PROSE * 3}{text} {PROSE * 2}".split()
    assert extract_texts([f"<html><body>{ARTICLE % inner}"], page_model()) == [" ".join(whole)]


def test_broken_markup_is_read_in_one_go():
    for part in ("<a ", "a <b ", "<a href=\"", "<a b=\"<a \" ", "<a b='<a \"'", "<!", "<!--", "<script>", "<button>", "<i><p>",
                 "</script ", "<select><", "<div></p>", "<b>a</b>", "&", "<title>", "<a b=c>", "<svg><text>"):
        begun = time.perf_counter()
        page = read_page("<p>start" + part * (1_000_000 // len(part)))
        assert page.text[2] is None or page.text[2].startswith("start")
        assert time.perf_counter() - begun < 10, part


def test_odd_pages(spark):
    odd = [None, "", "<", "<!-- open", "<p", "<script>x", "</div></div>", "<div>" * 3000, "a < b & c"]
    rows = [(i, None, html, 1) for i, html in enumerate(odd)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert len(found) == len(odd) and all(r["n_chars"] == len(r["text"]) for r in found)
