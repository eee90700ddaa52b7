from pyspark.sql import functions as F

from placeframe.llm.page_text import FORMS_PER_TASK, extract_main_text, host_wrappers, main_text, page_form

SCHEMA = "page_id int, url string, html string"


def page(number):
    """An invented page that marks no main part; its menu and legal line are plain text."""
    return (f"<html><body><div id=top-links><p>Home</p><p>Shop</p></div><h1>Title {number}</h1>"
            f"<div><p>Story {number} begins.</p><p>It ends.{number % 5}</p></div><p>All rights reserved.</p></body></html>")


def test_text_shared_by_a_hosts_pages_is_no_main_text(spark):
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(6)]
    rows += [(10 + i, "http://copies.example/", page(1)) for i in range(5)]          # one page, delivered five times
    rows += [(20, "http://single.example/", page(2)), (21, None, None), (22, "http://a.example/none", "")]
    rows += [(30 + i, f"http://same.example/{i}", f"<p>Only this text.</p><!-- {i} -->") for i in range(4)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i in range(6):
        assert found[i] == f"Title {i}\nStory {i} begins.\nIt ends.{i % 5}"
        assert found[i] != main_text(page(i), frozenset())                            # what the page alone would give
    whole = "Home\nShop\nTitle {0}\nStory {0} begins.\nIt ends.{0}\nAll rights reserved."
    assert {found[10 + i] for i in range(5)} == {whole.format(1)} and found[20] == whole.format(2)
    assert found[21] == found[22] == "" and {found[30 + i] for i in range(4)} == {"Only this text."}


def test_one_wrapper_for_a_host_of_many_forms(spark):
    count = 2 * FORMS_PER_TASK + 5
    tags = ["h2", "p", "blockquote", "pre", "ul", "table", "section", "figure"]
    pages = ["<article>" + "".join(f"<{t}>x</{t}>" for bit, t in enumerate(tags) if i >> bit & 1) + "</article>" for i in range(count)]
    assert len({tuple(page_form(p)) for p in pages}) == count
    pages = spark.createDataFrame([("a", p) for p in pages] + [("b", "<p>x")], "host string, html string")
    wrappers = {r.host: r for r in host_wrappers(pages).collect()}
    assert len(wrappers) == 2 and wrappers["a"].pages == count
    assert host_wrappers(pages.where(F.lit(False))).collect() == []
    assert all(any(f"#article/{t}" in part for part in wrappers["a"].form) for t in tags)
