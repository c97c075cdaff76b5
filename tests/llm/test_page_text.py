import random

from shoplens.llm.page_text import extract_text, page_lines, shared_lines, template_lines

PAGES = "page_id long, url string, html string"


def common_length(a, b):
    """Length of a longest common subsequence, by its definition."""
    above = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
        above = row
    return above[-1]


def is_subsequence(part, whole):
    rest = iter(whole)
    return all(x in rest for x in part)


def test_alignment_is_a_longest_common_subsequence():
    draw = random.Random(5)
    for n in [0, 1, 3, 10, 40, 300, 700]:
        for kinds in (2, 8, 1000):
            a, b = ([draw.randrange(kinds) for _ in range(draw.randint(0, n))] for _ in range(2))
            found = [a[i] for i in sorted(shared_lines(a, b))]
            assert len(found) == common_length(a, b) and is_subsequence(found, b)


def test_long_pages_are_aligned():
    lines = list(range(20_000))
    assert len(shared_lines(lines, lines[::2] + [-1])) == 10_000


def test_an_edited_copy_beside_a_page_keeps_its_text():
    page, copy = ["Site", "one", "two", "three"], ["Site", "one", "two", "four"]
    assert template_lines(page, [copy, ["Site", "x"], ["Site", "y"]]) == [0]
    assert template_lines(page, []) == []


def text_of(html):
    return [line for line, _ in page_lines(html)]


def test_what_a_block_hides():
    assert text_of('<p class="notice">We use cookies<p>Real text') == ["Real text"]
    assert text_of('<ul><li class="ad">Buy<li>Kept<ul><li>Inner</ul><li>Last</ul>') == ["Kept", "Inner", "Last"]
    assert text_of('<div class="page has-sidebar"><article>Text</article></div>') == ["Text"]
    assert text_of('<article>Text</article><article class="comment">Nice!</article>') == ["Text"]
    assert text_of("<table><tr><td>a<td>b<tr><td>c</table>") == ["a", "b", "c"]


def test_pages_of_a_site_lose_its_template(spark):
    # Made-up site: one page in three has an article, two are copies, and one has no neighbour.
    page = "<div>Site &amp; Co</div>{}<div>All rights reserved</div>"
    rows = [(i, f"http://h.com/{i:02}", page.format(f"<{'article' if i % 3 == 0 else 'div'}><p>Text {i}<p>Same words</div>")) for i in range(30)]
    rows += [(40, "http://h.com/07?again", rows[7][2]), (41, "http://alone.com/", page.format("x")), (42, "no address", "<p>y"), (43, None, None), (43, None, None)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], PAGES + ", host string")
    found = extract_text(pages).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert texts[7] == texts[40] == "Text 7" and texts[41] == "Site & Co\nx\nAll rights reserved" and (texts[42], texts[43]) == ("y", "")
    assert texts[9].startswith("Text 9\nSame words") and "Site" not in texts[9]
    assert extract_text(pages.limit(0)).isEmpty()
