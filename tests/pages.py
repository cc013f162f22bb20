"""HTML builders for test pages. All names and values are synthetic."""

from html import escape

from cardtape.market import STATS
from tests.support import at

BADGE_CLASSES = "bg-gray rounded font-bold text-sm px-2 py-1 flex items-center"


def page(
    capture_id: int,
    html: str | None,
    fetched_at: str = "2024-09-27 00:00:12.5",
    **overrides,
) -> dict:
    url = "https://challenges.example/sbc/players/"
    return {
        "capture_id": capture_id,
        "url": url,
        "html": html,
        "fetched_at": at(fetched_at),
        **overrides,
    }


def render_listed_card(
    name: str = "ada-example",
    price: str = "1.2K",
    rating: int | str = 84,
    stats=(80, 71, 82, 83, 64, 75),
    version: str = "Normal",
) -> str:
    cells = "".join(
        f'<td class="table-{stat}">\n<div class="table-key-stats s">{value}</div></td>'
        for stat, value in zip(STATS, stats)
    )
    return f"""<tr><td><a href="/25/player/7/{name}">Card</a>
<div class="player-rating-card-text font-standard bold">{rating}</div>
<div class="table-player-revision">{version}</div></td>
<td class="table-pos"> <div class="bold">CM</div></td>
<td class="table-price no-wrap platform-ps-only">
<div class="price bold  centered small-row align-center">{price}<img alt="Coin"></div></td>
<td class="table-foot"><img alt="Strong Foot" src="/design2/img/static/filters/foot-left.svg"></td>
<td class="table-skills">3<i></i></td><td class="table-weak-foot">4<i></i></td>{cells}</tr>"""


def element(tag: str, classes: str, text: str | None) -> str:
    """Render an HTML element with escaped text, or return an empty string if text is None."""
    return "" if text is None else f'<{tag} class="{classes}">{escape(text)}</{tag}>'


def render_tile(
    name: str | None = "Amber Forge",
    price: str | None = "12,500",
    description: str | None = "Hand in a squad.",
    reward: str | None = "86 card",
    count: str | None = "3",
    expiry: str | None = "6 days",
    href: str | None = "/sbc/1/",
) -> str:
    link = (
        ""
        if href is None
        else f'<a id="top"></a><a href="{escape(href)}"><img src="t.png"></a>'
    )
    fields_html = "".join(
        f"<div><span>{label}</span> {element('span', 'font-bold', value)}</div>"
        for label, value in (("Challenges", count), ("Expires In", expiry))
        if value is not None
    )
    return (
        f"<div>{element('h2', 'text-xl font-bold', name)}{element('div', BADGE_CLASSES, price)}"
        f'<div class="grid grid-cols-[1fr_2fr] items-center p-2 gap-2">{link}'
        f"<div>{element('p', 'text-sm mb-3', description)}{render_reward_box(reward)}{fields_html}</div>"
        "</div></div>"
    )


def render_reward_box(reward: str | None) -> str:
    inner_html = element("p", "text-xs text-white", reward)
    return f'<div class="bg-darker-gray rounded px-2 py-1">{inner_html}</div>'


def summary(cost: str | None = "37,700", reward: str | None = "Jade Crate") -> str:
    inner_html = element("div", BADGE_CLASSES, cost) + render_reward_box(reward)
    return f'<div class="bg-dark-gray rounded grid grid-rows-[auto_1fr] items-center">{inner_html}</div>'


def render_segment(
    name: str | None, reward: str | None = None, lines=None, nested_html: str = ""
) -> str:
    lines_html = "".join(element("p", "text-sm dim", line) for line in lines or ())
    requirements_html = (
        ""
        if lines is None
        else f'<div class="mt-2 stack">{lines_html}<p>No loans.</p></div>'
    )
    inner_html = (
        element("h2", "", name)
        + element("p", "text-sm", "Intro")
        + render_reward_box(reward)
        + requirements_html
    )
    return f'<div class="rounded bg-dark-gray">{inner_html}{nested_html}</div>'
