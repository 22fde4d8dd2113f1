import time

import pytest

from postpulse.llm.html_text import main_text

PROSE = "There was a house by the river, and in the evening all of them went out to see what had been left there by the flood. "
LINK = "<li><a href=x>A linked line about other things</a></li>"


def article(inside="", outside=""):
    return f"<body><nav>{LINK}</nav><article><p>{PROSE * 3}</p>{inside}</article>{outside}</body>"


@pytest.mark.parametrize(
    ("page", "more"),
    [
        (article('<p data-x="a<b" title=\'c>d\'>It ended well.</p>'), "It ended well."),
        (article("<p><a href=x>One reference of the text, linked as a whole</a></p>"), "One reference of the text, linked as a whole"),
        (article('<div class="header"><h2>What came next</h2></div>'), "What came next"),
        (article("<ol><li>See <a href=x>one</a> of the books on it</li><li><a href=x>Another</a></li></ol>"), "See one of the books on it Another"),
        (article(f"<ul>{LINK}</ul>"), ""),
        (article(LINK.replace("li>", "p>") * 3), ""),
        (article(f'<div class="comment-thread"><p>{PROSE}</p></div>'), ""),
        (article("", f'<div class="reader-comments"><p>{PROSE * 9}</p></div>'), ""),
        (article("", f"<div class='sidebar-right'><p>{PROSE}</p></div><div id=gdpr-consent>{PROSE}</div>"), ""),
        (article("", f"<div><p>{PROSE * 2}</p></div>"), ""),
        (article("</section></div></aside>", "</article>"), ""),
    ],
)
def test_article_is_kept_and_the_rest_of_the_page_is_not(page, more):
    assert main_text(page) == f"{PROSE * 3}{more}".strip()


@pytest.mark.parametrize("head", ["<article><header><h1>The flood</h1></header>", "<header>Site</header><h1>The flood</h1><article class='post comments-open'>", "<div class='content no-sidebar'><h1>The flood</h1>"])
def test_title_belongs_to_the_text(head):
    assert main_text(f"{head}<p>{PROSE * 3}</p>") == f"The flood {PROSE * 3}".strip()


@pytest.mark.parametrize("part", ["<div>", "</section>", "<article>", "<main>", '<div class="', "<p a='", "<p '<", "<!"])
def test_broken_markup_takes_linear_time(part):
    started = time.perf_counter()
    main_text("<section>" + "<div>" * 50_000 + part * 100_000)
    assert time.perf_counter() - started < 5
