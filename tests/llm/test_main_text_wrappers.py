"""Articles inside wrappers and next to teasers."""

from __future__ import annotations

import pytest

from hedonic.llm.main_text import main_text

PARTS = [f"Part {i} of the story tells, at some length, how the river rose and what the town did about it." for i in range(5)]
STORY = "".join(f"<p>{p}</p>" for p in PARTS)
TEXT = "\n\n".join(PARTS)


@pytest.mark.parametrize("name", ["wrap has-sidebar", "site no-share", "content-sidebar-wrap", "with_comments page"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrappers_named_like_furniture_keep_their_article(name, tag):
    page = f'<div class="{name}"><{tag}>{STORY}</{tag}><div class="sidebar"><p>Weather: rain.</p></div></div>'
    assert main_text(page) == TEXT


def test_text_beside_a_teaser_in_an_article_element():
    page = f"<article><a href=x>Read this as well</a></article><div>{STORY}</div><article><p>Soon: more.</p></article>"
    assert PARTS[0] in main_text(page) and PARTS[-1] in main_text(page)


def test_long_furniture_beside_a_short_article():
    for name in ("sidebar", "comments-area", "ad"):
        assert main_text(f'<article><p>Short news.</p></article><div class="{name}">{STORY}</div>') == "Short news."
    assert main_text(f'<div>{STORY}</div><div id="comments">{STORY * 3}</div>') == TEXT


def test_a_page_of_furniture_has_no_text():
    assert main_text('<div class="cookie-notice"><p>We use cookies.</p></div><nav>Home</nav>') == ""
