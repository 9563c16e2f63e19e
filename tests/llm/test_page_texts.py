"""Main texts of made-up pages whose elements carry misleading names, and very long pages."""

import time

import pytest

from incidata.llm import html_text

TEXT = "The council met on Monday and agreed to repair the old bridge before winter comes."
PARAGRAPH = f"<p>{TEXT}</p>"


def page(body: str) -> str:
    return f"<html><body><nav><a href=/>Home</a> <a href=/news>News</a></nav>{body}<footer>Contact us</footer></body></html>"


@pytest.mark.parametrize("names", ["post type-post category-legal", "category-social", "tag-share-prices", "post comments-open", "entry has-sidebar"])
def test_articles_named_after_their_topics_stay(names):
    assert html_text.main_text(page(f'<article class="{names}"><h1>News</h1>{PARAGRAPH}{PARAGRAPH}</article>')) == f"News\n{TEXT}\n{TEXT}"


def test_sections_about_a_topic_stay_and_furniture_goes():
    social = '<div class="social-links"><p>Follow us on all of our channels today.</p></div>'
    assert html_text.main_text(page(f'<article>{PARAGRAPH}<section class="legal-background">{PARAGRAPH}</section>{social}</article>')) == f"{TEXT}\n{TEXT}"


@pytest.mark.parametrize("comments", [
    '<ol class="commentlist"><li><p>Great article, I liked it very much.</p></li></ol>',
    '<section id="comments"><article class="comment-body"><p>Great article, I liked it very much.</p></article></section>',
    '<article class="comment"><p>Great article, I liked it very much.</p></article>'])
def test_readers_comments_go(comments):
    assert html_text.main_text(page(f"<article>{PARAGRAPH}</article>{comments}")) == TEXT


def test_time_follows_the_length_of_a_page():
    blocks = "".join(f'<p>Part {i} of the article that goes on for a few words.</p><div class="ad">Buy number {i}</div>' for i in range(4_000))
    start = time.perf_counter()
    found = html_text.main_text(page(f"<article>{blocks}</article>")).split("\n")
    assert time.perf_counter() - start < 2 and len(found) == 4_000 and found[-1].startswith("Part 3999 ")


def test_an_earlier_text_column_is_replaced(spark):
    rows = spark.createDataFrame([("old", 1, page(f"<article>{PARAGRAPH}</article>"), "x")], "text string, page_id long, html string, `a b` string")
    found = html_text.extract_text(rows)
    assert found.columns == ["page_id", "a b", "text"] and found.first()["text"] == TEXT
