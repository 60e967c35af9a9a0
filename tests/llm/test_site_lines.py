"""Lines go by their share of a site's pages, as a plain count has it."""

from __future__ import annotations

from bondmart.llm.site_lines import drop_boilerplate

SCHEMA = "page_id long, url string, html string, host string"


def page(number: int, lines: list[str]) -> str:
    body = "".join(f"<p class='x'>{line}</p>" for line in lines)
    return f"<html><head><title>T{number}</title><script>var a = '<p>no</p>';</script></head><body>{body}<!-- c --></body></html>"


def test_repeated_lines_go(spark):
    rows = [(i, f"https://A.example.com/{i}", page(i, ["Menu", f"Story {i} &lt;b&gt;", "Menu", "Rare"][: 4 if i < 3 else 3]), None) for i in range(20)]
    rows += [(100 + i, f"http://b.example.com/{i}?q", page(i, ["Menu", f"Tale {i}"]), "x") for i in range(3)]
    rows += [(200, None, None, None), (None, "no host", "<p>plain</p>", None), (200, None, "", None), rows[0]]
    found = drop_boilerplate(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: (r.host, r.n_lines, r.n_dropped, r.text) for r in found}
    assert texts[1] == ("a.example.com", 5, 2, "T1\nStory 1 <b>\nRare")
    assert texts[9] == ("a.example.com", 4, 2, "T9\nStory 9 <b>")
    assert texts[101] == ("b.example.com", 3, 1, "T1\nTale 1")
    assert texts[200] == ("", 0, 0, "")
    assert texts[None] == ("", 1, 0, "plain")


def test_no_pages(spark):
    assert drop_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
