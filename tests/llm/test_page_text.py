import random

import pytest

from clickpulse.llm import page_text as P

# Pages made up for the test: site text without telling markup, adverts, comments and an unclosed paragraph.
SHOP = """<html><head><title>T</title></head><body><div>Our shop</div><p>{0}<p>Second &amp;
 <b>bo</b>ld {0}<div>Call us</div><div class="side ad">new advert {0}</div><script>if (a<b) "</p>"</script></body></html>"""
NEWS = """<body><nav><a>Home</a></nav><header>News</header><article><header><h1>Head {0}</h1></header><p>Told twice.<br>
More {0}</p><ul class=comments><li>first!</li></ul></article><!-- <p>no</p> --><footer>(c) {0}</footer>"""


def test_site_text_goes_and_article_text_stays(spark):
    rows = [(i, f"http://a.example/x/{i}", SHOP.format(i), "") for i in range(5)]
    rows += [(10 + i, f"https://News.example/{i}?q", NEWS.format(i), "") for i in range(3)]
    rows += [(20, None, None, ""), (21, "http://a.example/x/9", "", ""), (22, "junk", "plain <b>text</b> 3 < 4", ""), (22, "junk", "plain <b>text</b> 3 < 4", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string").repartition(4)
    found = P.main_texts(pages).collect()
    assert len(found) == len(rows)
    text = {r.page_id: r.text for r in found}
    assert all(text[i] == f"{i}\nSecond & bold {i}" for i in range(5))
    assert all(text[10 + i] == f"Head {i}\nTold twice.\nMore {i}" for i in range(3))
    assert text[20] == text[21] == "" and text[22] == "plain text 3 < 4"
    assert all(r.n_chars == len(r.text) for r in found)
    assert P.main_texts(pages.limit(0)).count() == 0


def test_copies_keep_their_text(spark):
    rows = [(i, f"http://a.example/x?from={i}", SHOP.format("one")) for i in range(3)]
    rows += [(3, "http://a.example/mirror/x", SHOP.format("one")), (4, "http://a.example/y", SHOP.format("two"))]
    rows += [(5 + i, f"http://b.example/{i}", SHOP.format("alone")) for i in range(2)]
    rows += [(7, "http://a.example/z", SHOP.format("one").replace("<body>", "<body><article>"))]
    found = P.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)).collect()
    text = {r.page_id: r.text for r in found}
    assert all(text[i] == "one\nSecond & bold one" for i in range(4)) and text[4] == "two\nSecond & bold two"
    assert text[5] == text[6] == text[7].replace("one", "alone") == "Our shop\nalone\nSecond & bold alone\nCall us"


@pytest.mark.parametrize("wrapper", ["form id=aspnetForm", "div class='layout has-sidebar'", "div class=nav-open", "main class=has-sidebar"])
def test_wrappers_of_the_page_are_no_furniture(wrapper):
    def kept(page):
        body = f"<body><{wrapper}>{page}</{wrapper.split()[0]}><footer>(c)</footer></body>"
        return [line for role, line in P.text_lines(body) if role != P.SITE]

    side = "<nav>Home</nav><div class=comments><p>first!</p></div><div class=related><article>Read on</article></div>"
    assert kept("<div><p>A story of some length, told in full and without markup.</p></div>" + side)[0].startswith("A story")
    assert "first!" not in kept("<p>A story of some length, told in full and without any telling markup.</p>" + side)
    assert kept("<article><header>Head</header><p>A story of some length.</p></article>" + side)[:2] == ["Head", "A story of some length."]


def test_an_article_stays_in_a_small_wrapper_and_teasers_and_comments_go():
    def fixed(page):
        return [line for role, line in P.text_lines(page) if role == P.ARTICLE]

    long = "<p>Much text beside it.</p>" * 9
    assert fixed(f"{long}<form><article>Story</article></form>") == fixed(f"{long}<div class=nav-open><main>Story</main></div>") == ["Story"]
    assert fixed(f"<article>Story</article><div class=related><article>Teaser</article></div><div class=comments>{long}</div>") == ["Story"]
    assert fixed(f"<article>Story<ul class=comments>{long}</ul></article><form>Your name</form>") == ["Story"]
    assert P.text_lines("<p>A post of a few words.</p><div class=comments><article class=comment>Me too</article></div>")[1][0] == P.SITE


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = P.shared_lines(a, b)
        assert len(found) == best[-1][-1] and found == sorted(set(found))
        rest = iter(b)
        assert all(a[i] in rest for i in found)
