"""Page text, URL verdicts, components and nearest neighbours."""

import itertools
import random

import numpy as np

from txrisk.llm import neighbours, page_text, urls
from txrisk.llm.components import connected_components

PAGE = (
    "<html><head><title>T</title></head><body><nav>Home</nav><div class=top>Our site</div>"
    "<div class=story><h2>Story {0}</h2><p>Text &amp; more {0}<p>End <b>b</b>old {0}</div>"
    "<div class=foot2>All rights</div><!-- x --><script>p('<p>no')</script></body></html>"
)


def test_wrapper_drops_constant_slots_and_keeps_varying_ones(spark):
    rows = [(i, f"http://h.example/{i}", PAGE.format(i), "x") for i in range(30)]
    rows += [(90, None, None, "x"), (91, "x", "", "x"), (92, "http://one.example/", PAGE.format(1), "x"), (0, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = page_text.extract_page_text(spark, pages).collect()
    text = {r["page_id"]: r["text"] for r in got}
    assert len(got) == len(rows)
    assert all(text[i] == f"Story {i} Text & more {i} End bold {i}" for i in range(30))
    assert text[90] == text[91] == ""
    assert text[92] == "Our site Story 1 Text & more 1 End bold 1 All rights"
    assert page_text.extract_page_text(spark, pages.limit(0)).count() == 0


def test_template_texts_may_miss_on_some_pages_and_stand_among_varying_ones(spark):
    page = "<body><div>{1}</div><div><p>Story {0}</p><p>More {0}</p><p>{2}</p></div><div>All rights</div></body>"
    rows = [(i, page.format(i, "Our menu" if i != 7 else "Closed today", "Write to us" if i != 9 else "No mail")) for i in range(40)]
    rows += [(100 + i, page.format("copied", "Our menu", "Write to us")) for i in range(400)]
    pages = spark.createDataFrame([(i, "http://h.example/", h) for i, h in rows], "page_id long, url string, html string")
    text = {r["page_id"]: r["text"] for r in page_text.extract_page_text(spark, pages).collect()}
    assert text[7] == "Closed today Story 7 More 7" and text[9] == "Story 9 More 9 No mail"
    assert all(text[i] == f"Story {i} More {i}" for i in range(40) if i not in (7, 9))
    assert text[100] == text[499] == "Story copied More copied"


def test_copies_of_one_page_are_no_template(spark):
    pages = spark.createDataFrame([(i, "http://h.example/", PAGE.format(1)) for i in range(20)], "page_id long, url string, html string")
    assert {r["text"] for r in page_text.extract_page_text(spark, pages).collect()} == {
        "Our site Story 1 Text & more 1 End bold 1 All rights"
    }


def test_article_without_its_surroundings():
    html = (
        "<body><header>Site</header><main><article><header><h1>Ti&shy;tle</h1></header><p>One<br>two</p>"
        "<div class='ad box'>Buy</div><form>Mail</form><p>Three<section class=comments><p>Nice!</section></article>"
        "</main><aside>Side</aside><article class=comment>Me too</article><footer>&copy;</footer>"
    )
    assert [text for _, _, text in page_text.read_page(html)[1]] == ["Ti­tle", "One two", "Three"]
    assert [text for _, _, text in page_text.read_page("a < b &lt; <b>c")[1]] == ["a < b < c"]


def test_tree_matching_aligns_inserted_nodes():
    shapes = [page_text.read_page(h)[0] for h in ("<p>x<div>y</div><ul></ul>", "<div>y</div><table></table><ul></ul>")]
    a, b = (page_text.Tree(shape, [1] * 4) for shape in shapes)
    assert page_text.align(a, b) == {0: 0, 2: 1, 3: 3}
    assert page_text.merge(a, b) == ("0 html\n1 p\n1 div\n1 table\n1 ul", [2, 1, 2, 1, 2])


def _largest_matching(a, b, x=0, y=0):
    """Size of the largest matching, by trying every choice."""

    def best(left, right):
        if not left or not right:
            return 0
        pair = 0
        if a.labels[left[0]] == b.labels[right[0]]:
            pair = _largest_matching(a, b, left[0], right[0]) + best(left[1:], right[1:])
        return max(pair, best(left[1:], right), best(left, right[1:]))

    return 1 + best(a.children[x], b.children[y])


def test_tree_matching_equals_brute_force():
    rng = random.Random(5)

    def tree():
        depths = [0]
        for _ in range(rng.randrange(12)):
            depths.append(rng.randint(1, depths[-1] + 1))
        return page_text.Tree("\n".join(f"{d} {rng.choice('abc') if d else 'html'}" for d in depths), [])

    for _ in range(300):
        a, b = tree(), tree()
        found = page_text.align(a, b)
        assert all(a.labels[x] == b.labels[y] for x, y in found.items())
        assert all(found[a.parents[x]] == b.parents[y] for x, y in found.items() if x)
        assert [found[x] for x in sorted(found)] == sorted(found.values())
        same = [a.labels[i] for i in a.children[0]] == [b.labels[i] for i in b.children[0]]
        assert same or len(found) <= _largest_matching(a, b)


def _texts(spark, htmls):
    rows = [(i, f"http://h.example/{i}", html) for i, html in enumerate(htmls)]
    found = page_text.extract_page_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_one_text_is_template_in_one_slot_and_content_in_another(spark):
    page = "<body><div>News</div><table><tr><td>{0}</table><div>{1}</div>"
    got = _texts(spark, [page.format(i, "News" if i == 3 else f"Story {i}") for i in range(12)])
    assert got == [f"{i} News" if i == 3 else f"{i} Story {i}" for i in range(12)]


def test_long_menus_small_hosts_and_deep_pages(spark):
    menu = "".join(f"<li>Entry {i}</li>" for i in range(2500))
    assert _texts(spark, [f"<ul>{menu}</ul><p>Story {i}" for i in range(2)]) == ["Story 0", "Story 1"]
    deep = "<div>" * 5000 + "{}" + "</div>" * 5000 + "<p>All rights"
    assert _texts(spark, [deep.format("one"), deep.format("two")]) == ["one", "two"]


RULES = [("org", "/", "allow"), ("bad.org", "/x", "block"), ("com", "/b", "block"), ("ok.com", "/b/ok", "allow")]


def test_verdicts_spread_over_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://a.net/1", link.format("https://z.com/b")),  # canonical page is blocked
        (2, "https://www.a.net/1?utm_source=q#top", None),  # plain form is page 1's
        (3, "http://c.net/", "<meta http-equiv=refresh content='0; url=/2'>"),
        (4, "http://c.net/2", link.format("http://ok.com/b/ok")),
        (5, "http://d.net/", link.format("http://c.net/2") + link.format("x")),
        (6, "http://c.net/3", link.format("http://y.com/b") + "<meta http-equiv=refresh content='0;url=http://c.net/2'>"),
        (7, "http://SUB.bad.org/x/y", link.format("http://ok.com/b/ok")),  # own rule before aliases
        (8, None, None), (9, "no scheme", None), (10, "http://q.net", None), (10, "http://q.net", None),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = urls.judge_urls(spark, pages, rules).collect()
    assert len(got) == len(rows)
    verdict = {r["page_id"]: r["verdict"] for r in got}
    assert [i for i in verdict if verdict[i] == "block"] == [i for i in verdict if i in (1, 2, 7)]
    by_id = {r["page_id"]: r for r in got}
    assert (by_id[7]["host"], by_id[7]["path"], by_id[7]["rule"]) == ("sub.bad.org", "/x/y", "bad.org/x")
    assert (by_id[9]["host"], by_id[9]["path"], by_id[9]["rule"]) == ("", "", None)
    assert urls.judge_urls(spark, pages.limit(0), rules).count() == 0
    assert urls.judge_urls(spark, pages, rules.limit(0)).where("verdict = 'block'").count() == 0


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(40)]
    for edges in (chain, [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(5, 5), (None, 3)]):
        parent = list(range(61))

        def root(i):
            while parent[i] != i:
                i = parent[i]
            return i

        real = [(a, b) for a, b in edges if a is not None and a != b]
        for a, b in real:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        got = connected_components(spark, spark.createDataFrame(edges, "src long, dst long"))
        assert sorted(map(tuple, got.collect())) == sorted((n, root(n)) for n in {n for e in real for n in e})


def test_hilbert_curve_visits_every_cell_by_unit_steps():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.argsort(neighbours.hilbert_positions(cells, 3))]
    assert len({tuple(c) for c in path}) == 512
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6)).astype(np.float32)
    vectors[100:180] = vectors[7]  # copies: ties go to the smaller id
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    bad = [(1000, None), (1020, [0.0] * 6), (1040, [float("nan")] * 6), (1060, [None] * 6), (1080, []), (None, rows[1][1])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + bad + rows[:5]], "vec_id long, embedding array<float>, rank int")
    got = neighbours.nearest_neighbours(spark, table, k=20, window=5, block_rows=70).collect()
    exact = vectors.astype(np.float64)
    want = {}
    for q in range(0, 300, 20):
        scores = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        want |= {(q, rank + 1): i for rank, i in enumerate(order)}
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in got} == want
    few = neighbours.nearest_neighbours(spark, table.where("vec_id < 4"), k=20).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3]
    assert neighbours.nearest_neighbours(spark, table.limit(0)).count() == 0
