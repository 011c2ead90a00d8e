"""What belongs to a host's template, and what is text, on small invented pages."""

import pytest

from footfall.llm.html_extraction import blocks, extract_text


def texts(spark, pages):
    rows = [(i, f"http://a.org/{i}", page) for i, page in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def kept(page):
    return [text for _, content, text in blocks(page) if content]


STORY = "A story that is long enough to be more than what is around it, number {}."


def test_copies_keep_their_text(spark):
    page = f"<body><div class=box>Welcome</div><div class=story>{STORY}</div></body>"
    assert texts(spark, [page] * 5) == ["Welcome\n" + STORY] * 5


def test_fixed_tokens_beside_slots_are_template(spark):
    page = "<body><div class=box>Welcome</div><div class=story>{}</div></body>"
    stories = [STORY.format(i) for i in range(4)]
    assert texts(spark, map(page.format, stories)) == stories


def test_only_tokens_with_equal_vectors_are_compared(spark):
    """Copies of one page on a host whose other pages differ: the odd container is on the copies
    only, so its class has no slots."""
    others = [f"<body><div class=box>Welcome</div><div class=story>{STORY.format(i)}</div></body>" for i in range(4)]
    copies = ["<body><div class=letter>Dear reader, this is the only letter we have.</div></body>"] * 3
    assert texts(spark, others + copies) == [STORY.format(i) for i in range(4)] + ["Dear reader, this is the only letter we have."] * 3


def test_near_copies_keep_their_text(spark):
    pages = [f"<body><div class=date>{i} May</div><div class=story>{STORY}</div></body>" for i in range(4)]
    assert texts(spark, pages) == [f"{i} May\n{STORY}" for i in range(4)]


@pytest.mark.parametrize("page,text", [
    ("<article><p>a</p><section id='related-work'>b</section><div class='content-header'>c</div></article>", ["a", "b", "c"]),
    ("<article><p>a</p><div class='related'>b</div><div id=comments-list>c</div><aside>d</aside></article>", ["a"]),
    ("<div class='has-sidebar'><article>a</article></div>", ["a"]),
    ("<div class='has-sidebar wide'><p>a</p><div class='left-sidebar'>b</div></div>", ["a"]),
    ("<form action=x>b<main><p>a</p><form>c</form></main></form>", ["a"]),
    ("<article>a</article><div id='comments'><article class='entry'>b</article></div>", ["a"]),
    ("<article>a<section class=comments><article>b</article></section></article>", ["a"]),
    ("<article>a</article><article class='comment-body'>b</article>", ["a"]),
])
def test_names_of_parts(page, text):
    assert kept(page) == text
