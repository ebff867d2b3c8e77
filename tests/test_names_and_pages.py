"""Names in texts and elements of web pages, on texts made up for the test."""

import pytest

from tablewright.functions import names
from tablewright.functions.markup import page_elements, split_elements


@pytest.mark.parametrize("at_once", [1 << 24, 10])
def test_names_are_found_as_by_a_plain_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(names, "AUTOMATON_CHARS", at_once)  # 10: several searches
    catalog = [("a", " Tea "), ("b", "green TEA"), ("c", "tea tea"), ("d", "TEA"), ("e", ""), ("f", None), ("g", "Größe 4")]
    texts = [(1, "Tea tea tea, green tea!"), (1, "Tea tea tea, green tea!"), (2, "teapot 4tea étea"), (3, None), (4, "GRÖSSE 4 größe 4, größe 40")]
    rows = spark.createDataFrame(texts, "id long, text string")
    found = names.find_names(rows, "text", spark.createDataFrame(catalog, "key string, name string"), "key", "name")
    wanted = []
    for i, text in texts:
        for key, name in catalog:
            lower, n = (text or "").lower(), (name or "").strip().lower()
            places = [p for p in range(len(lower)) if n and lower.startswith(n, p) and not lower[:p][-1:].isalnum()
                      and not lower[p + len(n):][:1].isalnum()]
            wanted += [(i, key, len(places))] if places else []
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert names.find_names(rows, "text", spark.createDataFrame([], "key string, name string"), "key", "name").collect() == []


@pytest.mark.parametrize("page, elements", [
    ("<H1 class='a>b'>One</h1><p>two<P>three</p> outside <td>4</td><th>5", ["heading One", "paragraph two", "paragraph three", "table_cell 4", "table_cell 5"]),
    ("<div><p>in</div>out<ul><li>a<ul><li>b</ul>c", ["paragraph in", "list_item a", "list_item b"]),
    ("</p><p>a</i> &amp;&nbsp;<br>b<img src=x>c&lt;p&gt;</p>", ["paragraph a & bc<p>"]),
    ("<p>a<!-- <li>no --><script>'<p>'</script><style>p{}</STYLE >b<script>open", ["paragraph ab"]),
    ("<li> </li><p>cut <a href='x", ["paragraph cut"]), ("1 < 2 <p>3 < 4", ["paragraph 3 < 4"]), ("", []),
])
def test_elements_of_broken_pages(page, elements):
    assert [" ".join(e) for e in split_elements(page)] == elements


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a<p>b"), (2, None), (3, "x"), (None, "<li>" + "y" * 300_000)], "page_id long, html string")
    rows = [(r.page_id, r.element_id, r.element_type, len(r.content)) for r in page_elements(pages).collect()]
    assert rows == [(1, 0, "paragraph", 1), (1, 1, "paragraph", 1), (None, 0, "list_item", 300_000)]
