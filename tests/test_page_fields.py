"""Category and product links of stored pages. The pages are made up for the test."""

import pytest

from clickpulse.operators.search import extract_page_fields

CASES = [
    ('<h1>Pen</h1><p><b>Category:</b> Office</p><a href="/product?id=7">a</a><a href="/product?id=7">b</a><a href="/product?id=9">c</a>',
     "Office", [7, 9]),
    ("<p>CATEGORY: Office Price: 3 Reviews: 2</p>", "Office", []),
    ("<div>category :   Books &amp; Media</div><div>Reviews: 4</div>", "Books & Media", []),
    ('<script>var x = "Category: Fake";</script><p>nothing</p>', None, []),
    ("<span>see /product?id=12 and /product?id=3</span>", None, [12, 3]),
    ("".join(f'<a href="http://shop.test/product?id={i}">x</a>' for i in range(1, 8)), None, [1, 2, 3, 4, 5]),
    ("<p>Category: Name: Widget</p>", None, []),
    ("", None, []),
    (None, None, []),
]


@pytest.mark.parametrize(("html", "category", "ids"), CASES)
def test_fields_of_a_page(spark, html, category, ids):
    pages = spark.createDataFrame([(1, "http://shop.test/", html)], "page_id long, url string, html string")
    row = extract_page_fields(pages).first()
    assert (row.category, row.product_ids) == (category, ids)
