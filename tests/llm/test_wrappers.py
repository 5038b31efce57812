"""Test wrapper induction on synthetic sites with known articles, plus DOM parsing and tree matching."""

import json
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from auctionlake.llm import wrappers
from auctionlake.llm.dom import Page, TreeMatcher
from auctionlake.llm.wrappers import extract_main_text, induce_wrappers
from tests.llm.corpus import (
    assert_preserves_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows


def article(number):
    """Return a title followed by paragraphs. Every fifth article is shorter than the ads on its page."""
    sizes = [3] if number % 5 == 0 else [40 + 9 * i for i in range(1 + number % 4)]
    return [
        generate_text((number, "title"), 5),
        *(generate_text((number, i), size) for i, size in enumerate(sizes)),
    ]


def links(number, count=5):
    return "".join(
        f'<li><a href="/{n}">{generate_text((number, n, "link"), 4)}</a>'
        for n in range(count)
    )


def semantic(number, title, *paragraphs):
    comments = "".join(
        f"<article class=comment><p>{generate_text((number, n, 'c'), 150)}</article>"
        for n in range(number % 3)
    )
    return f"""<!DOCTYPE html><title>{title}</title><style>p {{ margin: 0 }}</style><script>write("</p>x")</script>
        <body class="has-sidebar"><header><h1>The Site</h1></header><nav><ul>{links(number)}</ul></nav>
        <main><article><header><h1>{title}</h1></header>
        {"<div class='ad'>Buy</div>".join(f"<p>{p}" for p in paragraphs)}
        <form><label>Mail</label><input><button>Go</button></form></article>
        <section id=comments>{comments}</section></main>
        <aside>{generate_text((number, "aside"), 90)}</aside><footer>&copy; {number}</footer>"""


def unnamed(number, title, *paragraphs):
    """Render a page whose markup does not distinguish the article from a varying ad, comments or a long constant notice."""
    notice = f"<div class=k1>{generate_text('notice', 300)}</div>" * (number % 2)
    comments = "".join(
        f"<div class=k7><b>user{n}</b><p>{generate_text((number, n, 'c'), 25)}</p></div>"
        for n in range(number % 4)
    )
    return f"""{notice}<div class=k2><ul>{links(number)}</ul></div><div class=k3>{generate_text((number, "ad"), 15)}</div>
        <div class=k4><div class="k5 e-{number}"><h2>{title}</h2>{"".join(f"<p>{p}</p>" for p in paragraphs)}
        <ul>{links("more", 2)}</ul><p>Thank you for reading.</p></div><div class=k6>{comments}</div></div>"""


def bare(number, title, *paragraphs):
    """Render a page whose containers differ only in position and structure. An optional container shifts the others."""
    banner = f"<div><div>{generate_text((number, 'flash'), 8)}</div></div>" * (
        number % 3 == 0
    )
    return f"""{banner}<div><ul>{links(number)}</ul></div><div><h1>{title}</h1>{"<br>".join(paragraphs)}</div>
        <div>{generate_text((number, "ad"), 12)}</div><div>{generate_text("legal", 200)}</div>"""


def tabular(number, title, *paragraphs):
    return f"""<form><table><tr><td colspan=2>{generate_text("masthead", 9)}<tr><td><ul>{links(number)}</ul>
        <td><h1>{title}</h1><div class=text>{"".join(f"<div>{p}</div>" for p in paragraphs)}</div>
        <td>{generate_text((number, "ad"), 10)}</table></form>"""


def make_site_pages(layout, count=20):
    return [
        (f"https://{layout.__name__}.example/{n}", layout(n, *article(n)))
        for n in range(count)
    ]


def pages(spark, rows):
    return spark.createDataFrame(rows, "url string, html string")


def test_extracts_articles_from_four_layouts(spark):
    rows = [
        *make_site_pages(semantic),
        *make_site_pages(unnamed),
        *make_site_pages(bare),
        *make_site_pages(tabular),
    ]
    actual = {
        row.url: row.text for row in extract_main_text(pages(spark, rows)).collect()
    }
    assert actual == {
        url: "\n".join(article(int(url.rpartition("/")[2]))) for url, _ in rows
    }


def test_wrapper_records_constant_texts_per_host(spark):
    rows = [
        (url.replace("unnamed.example", "me@Unnamed.EXAMPLE:80", n % 2), html)
        for n, (url, html) in enumerate(make_site_pages(unnamed))
    ]
    ((host, wrapper),) = induce_wrappers(pages(spark, rows)).collect()
    constants = sorted(
        (text["size"], text["pages"])
        for slot in json.loads(wrapper)["slots"]
        for text in slot["constants"]
    )
    assert host == "unnamed.example"
    assert constants[-2:] == [
        (len("Thank you for reading."), 20),
        (len(generate_text("notice", 300)), 10),
    ]


def reference_slot_stats(html_pages, template):
    """Return the page count, varying text length and constants of each slot, keyed by slot path."""
    texts_by_path, slot_stats = defaultdict(list), {}
    for page in map(Page, html_pages):
        shape = page.shape()
        paths = [()]
        page_texts = defaultdict(set)
        for parent, step in zip(shape[1][1:], TreeMatcher().steps(shape, template)[1:]):
            paths.append((*paths[parent], step))
        for block in page.blocks:
            page_texts[paths[block.node]].add(
                (block.text, len(block.text) - block.linked)
            )
        for path, texts in page_texts.items():
            texts_by_path[path].append(texts)
    for path, per_page in texts_by_path.items():
        text_stats = [
            (size, count)
            for (_, size), count in Counter(
                text for texts in per_page for text in texts
            ).items()
        ]
        min_pages = max(2, 0.8 * len(per_page))
        varying_length = sum(
            size * count for size, count in text_stats if count < min_pages
        )
        slot_stats[path] = (
            len(per_page),
            varying_length,
            sorted((size, count) for size, count in text_stats if count >= min_pages),
        )
    return slot_stats


def test_induction_matches_in_memory_reference(spark):
    layouts = {
        "a": [semantic] * 9 + [bare] * 4,
        "b": [unnamed] * 11,
        "c": [tabular] * 12,
        "d": [tabular] * 7,
    }
    sites = {
        host: [layout(n, *article(n)) for n, layout in enumerate(host_layouts)]
        for host, host_layouts in layouts.items()
    }
    rows = [
        (f"https://{host}/", html)
        for host, html_pages in sites.items()
        for html in [*html_pages, html_pages[0]]
    ]
    induced = {
        host: json.loads(wrapper)
        for host, wrapper in induce_wrappers(pages(spark, rows)).collect()
    }
    reference = {
        host: reference_slot_stats(sites[host], json.loads(induced[host]["template"]))
        for host in sites
    }

    for host, wrapper in induced.items():
        shape_counts = Counter(
            json.dumps(Page(html).shape(), separators=(",", ":"))
            for html in sites[host]
        )
        assert shape_counts[wrapper["template"]] == max(shape_counts.values())
        same_template_stats, expected = [
            reference[other]
            for other in sites
            if induced[other]["template"] == wrapper["template"]
        ], []
        for path, (page_count, varying_length, constants) in reference[host].items():
            page_counts, lengths, _ = zip(
                *(
                    slot_stats[path]
                    for slot_stats in same_template_stats
                    if path in slot_stats
                )
            )
            expected.append(
                (
                    constants,
                    round(
                        (varying_length + 3 * (sum(lengths) / sum(page_counts)))
                        / (page_count + 3),
                        6,
                    ),
                )
            )
        assert sorted(expected) == sorted(
            (
                sorted((text["size"], text["pages"]) for text in slot["constants"]),
                round(slot["varying"], 6),
            )
            for slot in wrapper["slots"]
        )


def test_extract_main_text_handles_edge_cases(spark):
    long_article = [generate_text(i, 30) for i in range(3000)]
    cases = [
        *[("http://copies.example/", "<p>The same page</p>", "The same page")] * 4,
        (None, semantic(1, *article(1)), "\n".join(article(1))),
        ("no host", "bare text", "bare text"),
        ("http://odd.example/1", None, ""),
        ("http://odd.example/2", "", ""),
        ("http://odd.example/3", "<nav>menu</nav><script>x", ""),
        ("http://deep.example/", "<div>" * 5000 + "deep</span>" * 3, "deepdeepdeep"),
        (
            "http://long.example/",
            "<article>" + "".join(f"<div>{text}</div>" for text in long_article),
            "\n".join(long_article),
        ),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(cases, "url string, html string, expected string")
    )
    for row in assert_preserves_columns(pages_df, extract_main_text(pages_df), "text"):
        assert row.text == row.expected, row.url


def test_empty_input_returns_empty_result(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<P>a &amp;lt; b&nbsp;&#233;\n\t<b>bo</b>ld<br>next<p>last",
            ["a &lt; b é bold", "next", "last"],
        ),
        (
            "<p><b>open<br><p>1 < 2 <!-- <p>no --> <a title='a>b'>x</a>",
            ["open", "1 < 2 x"],
        ),
        (
            "<p>one <span class=ad>buy</span> line<span hidden>?</span></p>tail",
            ["one buy line", "tail"],
        ),
        (
            "one<aside>note</aside>two <button>Go</button>&#" + "9" * 5000,
            ["one", "note", "two \ufffd"],
        ),
        (
            "<ul><li class=share>like<li>item</ul><div style='display: none'>x</div>",
            ["like", "item"],
        ),
        (
            "<div class=with-sidebar><h1>Title</h1>text<div class=sidebar>more</div></div>",
            ["Title", "text", "more"],
        ),
    ],
    ids=["text", "unclosed", "inline", "regions", "lists", "wrapper"],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def flat(tree):
    """Flatten a nested (label, children) tree into a shape: preorder lists of labels and parent indices."""
    labels, parents, stack = [], [], [(tree, -1)]
    while stack:
        (label, children), parent = stack.pop()
        stack += [(child, len(labels)) for child in reversed(children)]
        labels.append(label)
        parents.append(parent)
    return labels, parents


def test_simple_tree_matching_preserves_order_and_depth():
    def make_tree(label, *children):
        return label, tuple(
            child if isinstance(child, tuple) else (child, ()) for child in children
        )

    template = make_tree("r", make_tree("a", "x"), "b", make_tree("a", "y", "z"))
    page = make_tree("r", "c", make_tree("a", "y", "z", "w"), "b")
    assert TreeMatcher().match(flat(page), flat(template)) == (4, {1: 2})
    assert TreeMatcher().steps(flat(page), flat(template)) == [
        "r",
        "c",
        2,
        0,
        1,
        "w",
        "b",
    ]


@pytest.mark.parametrize("layout", [unnamed, bare])
def test_extracts_articles_from_minority_layout_on_large_host(spark, layout):
    layouts = [layout] * 20 + [semantic] * 400
    rows = [
        (f"https://large.example/{n}", page_layout(n, *article(n)))
        for n, page_layout in enumerate(layouts)
    ]
    actual = {
        row.url: row.text for row in extract_main_text(pages(spark, rows)).collect()
    }
    assert actual == {url: "\n".join(article(n)) for n, (url, _) in enumerate(rows)}


@cache
def match_by_full_table(one, other):
    if one[0] != other[0]:
        return 0
    curr_row = [0] * (len(other[1]) + 1)
    for child in one[1]:
        prev_row, curr_row = curr_row, [0]
        for j, other_child in enumerate(other[1]):
            curr_row.append(
                max(
                    curr_row[-1],
                    prev_row[j + 1],
                    prev_row[j] + match_by_full_table(child, other_child),
                )
            )
    return curr_row[-1] + 1


@pytest.mark.parametrize(
    "widths, trials", [((5, 5), 300), ((250, 30), 3), ((30, 250), 3), ((1200, 1100), 1)]
)
def test_sibling_alignment_is_optimal_for_any_list_length(widths, trials):
    rng = random.Random(1)

    def make_children(count, depth):
        return tuple(
            (rng.choice("abc"), make_children(rng.randint(0, depth), depth - 1))
            for _ in range(count)
        )

    for _ in range(trials):
        page, template = (("r", make_children(width, 2)) for width in widths)
        score, alignment = TreeMatcher().match(flat(page), flat(template))
        assert score == match_by_full_table(page, template)
        assert score == 1 + sum(
            match_by_full_table(page[1][i], template[1][j])
            for i, j in alignment.items()
        )
        assert [alignment[i] for i in sorted(alignment)] == sorted(
            set(alignment.values())
        )


def test_constant_block_after_long_article_is_removed_as_boilerplate(spark):
    articles = [
        [generate_text((number, n), 20) for n in range(3 if number else 150)]
        for number in range(6)
    ]
    boilerplate = "<div class=k9>Thank you for reading.</div>"
    rows = [
        (
            f"https://long.example/{number}",
            "<article>" + "".join(f"<div>{text}</div>" for text in texts) + boilerplate,
        )
        for number, texts in enumerate(articles)
    ]
    actual = extract_main_text(pages(spark, rows)).collect()
    assert [row.text for row in sorted(actual)] == [
        "\n".join(texts) for texts in articles
    ]


ORDINARY_MARKUP = [
    (
        '<article class="post tag-social"><h2>{0}</h2><p>{1}<p>{2}</article>',
        "{0}|{1}|{2}",
    ),
    ('<h1>{0}</h1><div class="content has-sidebar"><p>{1}<p>{2}</div>', "{0}|{1}|{2}"),
    (
        "<div class=widget><div class=k1><h3>{0}</h3><p>{1}<p>{2}</div></div>",
        "{0}|{1}|{2}",
    ),
    (
        '<article><p>{1}<p>Price is <span class="share-price">{0}</span> today</article>',
        "{1}|Price is {0} today",
    ),
    (
        '<article><h1>{0}</h1><p>{1}<section id="related-work"><p>{2}</section></article>',
        "{0}|{1}|{2}",
    ),
    ('<div class=k1><p>{1}<p>{2}<ul><li><a href="/">{0}</a></ul></div>', "{1}|{2}|{0}"),
    (
        "<article><h1>{0}</h1><p>{1}<h2>Ingredients</h2><p>{2}<p>Bye</article>",
        "{0}|{1}|Ingredients|{2}",
    ),
    ('<article><h1>{0}</h1><p>{1}<div class="ad-slot">{2}</div></article>', "{0}|{1}"),
    *(
        (
            "<div>" * depth
            + "<div class=k1><h1>{0}</h1><p>{1}<p>{2}</div><div class=k2>Next: {0}",
            "{0}|{1}|{2}",
        )
        for depth in (10, 60, 2000)
    ),
    ("<div class=k1>{1}</div><div class=k2>{3}</div>", "{1}"),
]


def test_extracts_common_markup_at_any_depth_and_breaks_ties_by_document_order(spark):
    rows = []
    for host, (markup, expected) in enumerate(ORDINARY_MARKUP):
        for number in range(12):
            texts = [
                generate_text((number, i), size) for i, size in enumerate((4, 60, 40))
            ]
            html = f"<nav>{links(0)}</nav>{markup.format(*texts, texts[1][::-1])}<footer>The Site</footer>"
            rows.append(
                (
                    f"https://{host}.example/{number}",
                    html,
                    expected.format(*texts).replace("|", "\n"),
                )
            )
    for row in extract_main_text(
        spark.createDataFrame(rows, "url string, html string, expected string")
    ).collect():
        assert row.text == row.expected, row.url


def test_sample_pages_require_wrappers_when_markup_is_obfuscated(
    spark, sample_dir, monkeypatch
):
    def extract_texts(rows):
        return sorted(
            extract_main_text(pages(spark, rows)).select("url", "text").collect()
        )

    def obfuscate_markup(html):
        """Obfuscate the tags, classes and IDs that identify the article, and add a constant notice longer than many articles."""
        html = html.replace("<body>", f"<div>{generate_text('notice', 150)}</div>")
        html = re.sub(r'(class|id)="(\w+)"', r'\1="zq\2"', html)
        return re.sub("<(/?)(article|nav|footer)>", r"<\1div class=zq\2>", html)

    original_rows = [
        (page["url"], page["html"]) for page in read_rows(sample_dir, "pages")
    ]
    obfuscated_rows = [(url, obfuscate_markup(html)) for url, html in original_rows]
    articles = extract_texts(original_rows)
    original_tree_wrappers = wrappers._tree_wrappers
    assert extract_texts(obfuscated_rows) == articles
    monkeypatch.setattr(
        wrappers,
        "_tree_wrappers",
        lambda trees, slots: original_tree_wrappers(trees, slots).limit(0),
    )
    assert extract_texts(obfuscated_rows) != articles
