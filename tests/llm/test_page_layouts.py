"""Main text on usual page layouts; the pages are made up."""

import pytest

from quarry.llm.html_text import main_text

ONE = " ".join(["The council met on Monday to talk about the new bridge over the river."] * 4)
TWO = " ".join(["Work on it will begin in spring, and the old one stays open until then."] * 3)
THREE = " ".join(["Two lanes are kept for buses, as most people cross the river by bus."] * 5)
TEXT = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
WHOLE = f"{ONE} {TWO} {THREE}"
MENU = '<ul class="menu"><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul>'
NOTICE = '<div class="cookie-notice"><p>We use cookies to make this site better for all of its readers every day.</p></div>'


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<article><div class="post-body social-enabled">{TEXT}</div></article>', WHOLE),
        (f'<div class="layout has-sidebar">{MENU}<div><div>{TEXT}</div></div></div>', WHOLE),
        (f'<div class="site has-sidebar">{MENU}<article>{TEXT}</article>{NOTICE}</div>', WHOLE),
        (f'<div class="content-sidebar-wrap"><main>{TEXT}</main></div>', WHOLE),
        (f'<article><div class="entry-header"><h1>A bridge</h1></div>{TEXT}</article>', f"A bridge {WHOLE}"),
        (f'<article><header class="header"><h1>A bridge</h1></header>{TEXT}</article>', f"A bridge {WHOLE}"),
        (f'<main>{TEXT}</main><div class="sidebar"><article><h2>More news</h2><p>{ONE}</p></article></div>', WHOLE),
        (f'<article>{TEXT}</article><div class="promoted"><article><p>{TWO}</p></article></div>', WHOLE),
        (f'<article>{TEXT}</article><div class="post-comments"><article><p>{ONE} {TWO}</p></article><article><p>{THREE}</p></article></div>', WHOLE),
        (f'<article><div class="entry comments-open">{TEXT}</div><div class="share-buttons"><a>Send</a> <a>Print</a></div></article>', WHOLE),
        (f"{NOTICE}{MENU}<div><h1>A bridge</h1>{TEXT}</div>", f"A bridge {WHOLE}"),
        (f'{MENU}<div class="sidebar"><p>{TWO}</p><a href="/x">All of it</a></div>', ""),
    ],
)
def test_class_names_of_the_layout_cost_no_text(page, text):
    assert main_text(f"<html><body>{page}</body></html>") == text
