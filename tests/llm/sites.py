"""Synthetic websites in several markup styles, with the expected article text for each page."""

import random
from html import escape

from tests.llm.support import make_random_words

# Templates for each style: (page, reader comment, in-article ad).
STYLES = {
    "semantic": (
        "<header><h1>Site</h1><p>{motto}</p></header><nav><ul>{menu}</ul></nav>{notice}<main><article><header>"
        "<h1>{title}</h1></header>{body}<footer>{teaser}</footer></article><section id=comments><h2>Comments</h2>"
        "{comments}</section></main><aside><p>{teaser}</aside><form><p>{motto}<input></form><footer>{legal}</footer>",
        "<article class=comment><p>{text}</p></article>",
        "<aside>{text}</aside>",
    ),
    "named": (
        "<form id=page><div class='wrap has-sidebar'><div id=topNav><ul>{menu}</ul></div>{notice}"
        "<div class='post post-{number}'><h1>{title}</h1><div class=entry-content>{body}</div>"
        "<div class=share-tools>{motto}</div></div><div class=comments-area>{comments}</div>"
        "<div id=sidebar><p>{teaser}</p></div><div class=site-footer><p>{legal}</p></div></div></form>",
        "<div id=comment-{number}><b>{name}</b><p>{text}</p></div>",
        "<div class=ad-slot><p>{text}</p></div>",
    ),
    "opaque": (
        "<div class=x1><div class=q7><ul>{menu}</ul></div>{notice}"
        "<div class=k2><div class=m4><h1>{title}</h1>{body}</div>"
        "<div class=z9><h3>Readers write</h3>{comments}</div></div><div class=w3><p>{teaser}</p><ul>{links}</ul></div>"
        "<div class=f5><p>{legal}</p></div></div>",
        "<div class=c8><div class=n1>{name}</div><p>{text}</p></div>",
        "<div class=b6><a href=/buy>{text}</a></div>",
    ),
    "nested": (
        "<div class=q7><ul>{menu}</ul></div><article><h1>{title}</h1><div class=y2>{teaser}</div>{body}"
        "<div class=z9><h3>Readers write</h3>{comments}</div></article><div class=f5>{legal}</div>",
        "<div class=c8><div class=n1>{name}</div><p>{text}</p></div>",
        "<div class=b6>{text}</div>",
    ),
    "split": (
        "<div class=q7><ul>{menu}</ul></div><div class=k2><div class=t1><h1>{title}</h1></div>"
        "<div class=m4>{body}</div>{comments}</div><div class=f5><p>{teaser}<p class=l3>{legal}</div>",
        "<div class=c8><div class=n1>{name}</div><p>{text}</p></div>",
        "</div><div class=b6><p>{text}</p></div><div class=m4>",
    ),
    "misnamed": (
        "<div class=menu><ul>{menu}</ul></div><h1>{title}</h1><div class='widget text'>{body}</div>"
        "<div class='widget teaser'><p>{teaser}</div><div class=comments>{comments}</div><div>{legal}</div>",
        "<p>{text}</p>",
        "<div class=ad>{text}</div>",
    ),
    "bare": (
        "<div><ul>{menu}</ul></div>{notice}<div><p>{motto}</p></div><div><h1>{title}</h1>{body}</div>"
        "<div>{comments}</div><div><p>{legal}</p></div>",
        "<div><div>{name}</div><div>{text}</div></div>",
        "<div>Advertisement</div>",
    ),
    "tables": (
        "<table><tr><td colspan=2>{motto}<tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td><ul>{links}</ul>"
        "<tr><td><p>{legal}</table>",
        "",
        "",
    ),
}

# In this style, teasers and ads are indistinguishable from short article blocks, so their text is retained.
UNMARKED_BOILERPLATE_STYLE = "nested"


def make_page(style: str, page_number: int) -> tuple[str, str]:
    """Generate a page's HTML and its expected article text."""
    rng = random.Random(f"{style} {page_number}")
    page_template, comment_template, ad_template = STYLES[style]

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(
            make_random_words(rng.getrandbits(32), rng.randint(min_words, max_words))
        )

    blocks, body = [make_text(3, 8)], []
    for kind in [
        "p",
        *rng.choices(
            ["p", "p", "p", "h2", "ul", "blockquote", "advert"], k=rng.randrange(9)
        ),
    ]:
        if kind == "advert":
            body.append(ad_template.format(text=(ad_text := make_text(5, 20))))
            blocks += [ad_text] * (style == UNMARKED_BOILERPLATE_STYLE)
        elif kind == "ul":
            items = [make_text(2, 9) for _ in range(3)]
            blocks += items
            body.append("<ul>" + "".join(f"<li>{item}" for item in items) + "</ul>")
        else:
            start = make_text(*((2, 4) if kind == "h2" else (15, 50)))
            link_text = make_text(1, 2)
            end = "<1 & 2>."
            blocks.append(f"{start} {link_text} {end}")
            body.append(
                f"<{kind}>\n  {start}<br><a href='/a>b'><em>{link_text}</em></a>&nbsp;{escape(end)}</{kind}>"
            )

    comments = (
        comment_template.format(number=n, name=make_text(1, 2), text=make_text(10, 70))
        for n in range(rng.randrange(7))
    )
    page_html = page_template.format(
        number=page_number,
        title=blocks[0],
        body="".join(body),
        comments="".join(comments),
        menu="".join(
            f"<li><a href=/{word}>{word}</a>" for word in make_random_words(1, 6)
        ),
        links="".join(
            f"<li><a href=/{n}>{make_text(4, 12)}</a></li>" for n in range(8)
        ),
        notice=f"<div class=n0>{' '.join(make_random_words(2, 40))}</div>"
        * rng.randrange(2),
        teaser=(teaser := make_text(10, 25)),
        motto=" ".join(make_random_words(3, 12)),
        legal=" ".join(make_random_words(4, 250)),
    )
    blocks[1:1] = [teaser] * (style == UNMARKED_BOILERPLATE_STYLE)
    head = f"<title>{blocks[0]}</title><style>p>a{{}}</style><script>x='</div><p>no'</script>"
    return (
        f"<!DOCTYPE html><html><head>{head}</head><body><!-- <p>no -->{page_html}",
        "\n\n".join(blocks),
    )
