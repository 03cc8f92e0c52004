"""Adversarial HTML layouts for article extraction. All sites, authors and comments are synthetic."""

import random

from tests.llm.corpus import prose

MENU = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href=/b>Shop</a></ul>"

# Boilerplate inside the article container, with names that do not identify it as boilerplate.
CLUTTERED_LAYOUTS = {
    "comments-in-article": "<article><h1>{title}</h1>{body}<div class=z>{comments}</div></article>",
    "counted-comments": "<div><h1>{title}</h1>{body}<div class=z><h3>{count} said</h3>{comments}",
    "unboxed-comments": "<div class=m><h1>{title}</h1>{body}<h3>Your views</h3>{comments}</div>",
    "linked-advert": "<article><h1>{title}</h1>{first}<div><a href=/x>{advert}</a></div>{rest}",
    "rotating-advert": "<div class=m><h1>{title}</h1>{first}<div class=q>{stock}</div>{rest}</div>",
    "labelled-advert": "<div><h1>{title}</h1>{first}<div class=q><i>Paid</i> {advert}</div>{rest}",
    "teasers": "<main><h1>{title}</h1>{body}<div class=r>{teasers}</div></main>",
    "next-page": "<article><h1>{title}</h1>{body}<p><a href=/n>{advert}</a> | <a href=/p>Back</a>",
    "custom-elements": """<div class=m><h1>{title}</h1>{body}<span class=share>{advert}</span>
        <cookie-banner>{advert}</cookie-banner></div>""",
}
# Articles split across several containers, or in a container whose name suggests boilerplate.
FRAGMENTED_LAYOUTS = {
    "nameless-parts": "<div><h1>{title}</h1>{boxes}</div><div>{comments}</div>",
    "two-parts": """<div class=w><h1>{title}</h1><div class=a>{first}</div><div class=ad>{advert}
        </div><div class=b>{rest}</div></div><div class=z>{comments}</div>""",
    "minor-headline": """<div><h1>The Site</h1></div><div class=post><h2>{title}</h2>
        <div class=entry>{body}</div></div><div class=z>{comments}</div>""",
    "boxed-headline": "<div><div class=a><h2>{title}</h2></div><div class=b>{body}</div></div>",
    "introduced": "<div><p>{title}</p><section>{body}</section></div><div>{comments}</div>",
    "open-for-comments": """<div class='post comments-open'><h1>{title}</h1>{body}</div>
        <div id=comments>{comments}</div>""",
    "free-of-adverts": "<h1>{title}</h1><div class='story ad-free share-enabled'>{body}</div>",
    "widgets": "<div class='widget a'><h3>{title}</h3>{body}</div><div class=widget>{stock}</div>",
    "in-a-form": "<form><div class=c><h2>{title}</h2>{body}</div><div class=z>{comments}</form>",
}


def make_line(seed: int, length: int) -> str:
    return " ".join(prose(seed, length).split())


def filled(layout: str, page_number: int) -> tuple[str, str]:
    """Return a page's HTML and expected article text. Comments are often longer than the article."""
    rng = random.Random(page_number)
    lengths = rng.choices([8, 30, 60, 120], k=rng.randint(2, 6))
    blocks = [
        make_line(100 * page_number + i + 50, length)
        for i, length in enumerate(lengths)
    ]
    paragraphs = [f"<p>{block}</p>" for block in blocks]
    comments = [
        f"<div class=c><b>{make_line(-9 * page_number - i, 2)}</b><p>{make_line(-900 * page_number - i, 70)}</div>"
        for i in range(rng.randint(0, 5))
    ]
    teasers = [
        f"<article><h3><a href=/t>{make_line(seed, 5)}</a></h3><p>{make_line(-seed, 25)}</article>"
        for seed in range(5_000 + 3 * page_number, 5_003 + 3 * page_number)
    ]
    markup = layout.format(
        title=make_line(page_number, 5),
        body="".join(paragraphs),
        first=paragraphs[0],
        rest="".join(paragraphs[1:]),
        boxes="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
        count=len(comments),
        comments="".join(comments),
        teasers="".join(teasers),
        advert=make_line(7_000 + page_number, 20),
        stock=make_line(6_000 + page_number % 4, 20),
    )
    return f"<nav>{MENU}</nav>{markup}", "\n\n".join(
        [make_line(page_number, 5), *blocks]
    )
