"""Tests for HTML fragment transformations and Markdown-to-HTML rendering."""

import random
import re
import time
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from plotveil.functions.html import extract_hrefs, tag_spoilers, strip_tags
from plotveil.functions.markdown_html import markdown_to_html
from plotveil.functions.plain_text import plain_text
from tests.functions.test_markup import MARKUP_FRAGMENTS
from tests.support import brute_force
from tests.support.forum import evaluate_expression

_SPOILER_START_TAGS = {
    '<span class="spoiler">': "<spoiler>",
    "<SPAN topic='a b' CLASS='x spoiler' id=1>": "<spoiler topic='a b' id=1>",
    "<span\nclass = spoiler>": "<spoiler>",
}
_OTHER_START_TAGS = [
    "<span>",
    '<span class="Spoiler spoilers">',
    '<span title=" class=spoiler ">',
]
_OTHER_FRAGMENTS = [
    "</span>",
    "</SPAN >",
    '<p class="spoiler">',
    "<spanner>",
    "< ",
    "x",
    "&lt;",
]


@pytest.fixture(scope="module")
def as_html(spark):
    """Build the rendering expression once, as building it is slower than rendering most texts."""
    return markdown_to_html("text")


def _reference_tag_spoilers(html):
    open_spans = []

    def replace_tag(match):
        tag = match[0]
        if tag in _SPOILER_START_TAGS or tag in _OTHER_START_TAGS:
            open_spans.append(tag in _SPOILER_START_TAGS)
        elif tag.startswith("</") and open_spans and open_spans.pop():
            return "</spoiler>"
        return _SPOILER_START_TAGS.get(tag, tag)

    return re.sub("</?[A-Za-z][^>]*>", replace_tag, html)


def test_tag_spoilers_handles_arbitrary_nesting(spark):
    fragments = brute_force.generate_fuzz_strings(
        [*_SPOILER_START_TAGS, *_OTHER_START_TAGS, *_OTHER_FRAGMENTS], 2000
    )
    fragments.append('<span class="spoiler"><span>' * 800 + "</span>" * 1601)
    for html, tagged in evaluate_expression(
        spark, tag_spoilers(F.col("text")), fragments
    ).items():
        assert tagged == _reference_tag_spoilers(html)


@pytest.mark.parametrize(
    ("drop", "keep", "expected"),
    [
        ([], None, "<P>a <em>b</em> < <pre x=1>c</pre>"),
        (["p", "em"], None, "a b < <pre x=1>c</pre>"),
        (["em"], ["p", "em"], "<P>a b < c"),
        ([], [], "a b < c"),
    ],
)
def test_strip_tags_preserves_content_and_prioritizes_drop_list(
    spark, drop, keep, expected
):
    html = "<P>a <em>b</em> < <pre x=1>c</pre>"
    assert (
        evaluate_expression(spark, strip_tags("text", drop, keep), [html])[html]
        == expected
    )


def test_strip_tags_rejects_regex_as_tag_name(spark):
    with pytest.raises(ValueError, match="not a tag name"):
        strip_tags("text", [".*"])


def test_extract_hrefs_matches_only_anchor_tags(spark):
    expected = {
        """<A HREF = one><a id=x href='two'><a title="href=no" href="3">""": [
            "one",
            "two",
            "3",
        ],
        """<!-- <a href=a> --><area href=b><a data-href=c><p title="<a href=d>">""": [],
        "<!-- never closed <a href=a>": [],
    }
    assert evaluate_expression(spark, extract_hrefs("text"), list(expected)) == expected


@pytest.mark.parametrize("piece", ["<a ", "</p", "<span class=spoiler ", '<a href="'])
def test_unclosed_tags_parse_as_text_in_linear_time(spark, piece):
    suffix, start = piece * 100_000, time.monotonic()
    html = f"<a href=x><span class=spoiler>{suffix}"
    tagged = evaluate_expression(spark, tag_spoilers(F.col("text")), [html])
    assert tagged[html] == f"<a href=x><spoiler>{suffix}"
    assert (
        evaluate_expression(spark, strip_tags("text", keep=[]), [html])[html] == suffix
    )
    assert evaluate_expression(spark, extract_hrefs("text"), [html])[html] == ["x"]
    assert time.monotonic() - start < 15


@pytest.mark.parametrize("piece, html", [("^(", "^("), ("^(*a* b", "^(<em>a</em> b")])
def test_unclosed_superscripts_parse_as_text_in_linear_time(
    spark, as_html, piece, html
):
    text, start = piece * 50_000, time.monotonic()
    assert (
        evaluate_expression(spark, as_html, [text])[text] == f"<p>{html * 50_000}</p>"
    )
    assert evaluate_expression(spark, plain_text("text"), [text])[text] == text.replace(
        "*", ""
    )
    assert time.monotonic() - start < 15


def test_renders_basic_markdown(spark, as_html):
    expected = {
        "": "",
        "one\r\ntwo\n\n\nthree": "<p>one\ntwo</p>\n<p>three</p>",
        "*a  \nb* [c\nd](/e)": '<p><em>a<br />\nb</em> <a href="/e">c\nd</a></p>',
        "*a\n\nb*": "<p>*a</p>\n<p>b*</p>",
        "## Title\n---": "<h2>Title</h2>\n<hr />",
        "> quoted": "<blockquote>\n<p>quoted</p>\n</blockquote>",
        "* a\n* b\n\n1. c": "<ul>\n<li>a</li>\n<li>b</li>\n</ul>\n<ol>\n<li>c</li>\n</ol>",
        "    *raw*": "<pre><code>*raw*\n</code></pre>",
        "**a *b* c** snake_case_name": "<p><strong>a <em>b</em> c</strong> snake_case_name</p>",
        "`*a* >!b!<` \\*c\\*": "<p><code>*a* &gt;!b!&lt;</code> *c*</p>",
        "x^2 ^(two words)": "<p>x<sup>2</sup> <sup>two words</sup></p>",
        "^(open ^(a ^ b)": "<p>^(open <sup>a ^ b</sup></p>",
        "[a](http://example.org/a_b_c)": '<p><a href="http://example.org/a_b_c">a</a></p>',
        "[a](javascript:go) <b> &amp; &": "<p>[a](javascript:go) &lt;b&gt; &amp; &amp;</p>",
        ">!it **ends**!<": '<p><span class="spoiler">it <strong>ends</strong></span></p>',
        '[A "B"](/s c)': '<p><span class="spoiler" topic="A &quot;B&quot;">c</span></p>',
    }
    assert evaluate_expression(spark, as_html, list(expected)) == expected


def test_renders_link_image_and_inline_code_edge_cases(spark, as_html):
    dune_link = '<a href="http://x.org/Dune_(novel)">a</a>'
    expected = {
        "([a](http://x.org/Dune_(novel)))": f"<p>({dune_link})</p>",
        "[a](http://x.org/Dune_\\(novel\\))": f"<p>{dune_link}</p>",
        '[a](/b "c (d)")': '<p><a href="/b" title="c (d)">a</a></p>',
        "![alt](http://x.org/i.png)": '<p><img alt="alt" src="http://x.org/i.png" /></p>',
        '[![*a*](i "t")](/b)': '<p><a href="/b"><img alt="*a*" src="i" title="t" /></a></p>',
        "<http://x.org/_a_>": '<p><a href="http://x.org/_a_">http://x.org/_a_</a></p>',
        "<javascript:go> ![a](data:b)": "<p>&lt;javascript:go&gt; ![a](data:b)</p>",
        "[a][B] [b][] [b] [c][d] `[b]`\n\n[b]: /e": '<p><a href="/e">a</a> <a href="/e">b</a>'
        ' <a href="/e">b</a> [c][d] <code>[b]</code></p>',
        "``a ` b`` `` `c` ``": "<p><code>a ` b</code> <code>`c`</code></p>",
        "\ufdd0\ufdde\ufde0\ufddf\ufffe0": "<p>\ufdd0\ufdde\ufde0\ufddf\ufffe0</p>",
    }
    assert evaluate_expression(spark, as_html, list(expected)) == expected


def test_renders_nested_blocks_in_blockquotes_and_lists(spark, as_html):
    expected = {
        "* a\n    * b\n* c": "<ul> <li>a <ul> <li>b</li> </ul> </li> <li>c</li> </ul>",
        "1. a\n\n2. b": "<ol> <li> <p>a</p> </li> <li> <p>b</p> </li> </ol>",
        "1. a\n\t- b\nc\n\nd": "<ol> <li>a <ul> <li>b c</li> </ul> </li> </ol> <p>d</p>",
        "- a\n\n  b\n* * *": "<ul> <li> <p>a</p> <p>b</p> </li> </ul> <hr_/>",
        "> a\n>> b\n>\n> c": "<blockquote> <p>a</p> <blockquote> <p>b</p> </blockquote>"
        " <p>c</p> </blockquote>",
        "> * a\n> * b": "<blockquote> <ul> <li>a</li> <li>b</li> </ul> </blockquote>",
        "> # a\n\n    * b": "<blockquote> <h1>a</h1> </blockquote> <pre><code>*_b </code></pre>",
        "a\n===\nb\n--\nc": "<h1>a</h1> <h2>b</h2> <p>c</p>",
    }
    # In the expected HTML, spaces represent newlines and underscores represent spaces.
    expected = {
        text: html.replace(" ", "\n").replace("_", " ")
        for text, html in expected.items()
    }
    assert evaluate_expression(spark, as_html, list(expected)) == expected


def test_loose_list_blockquote_merging_and_paragraph_continuation_rules(spark, as_html):
    a, b, c = (f"<li> <p>{text}</p> </li>" for text in "abc")
    expected = {
        "* a\n* b\n\n* c\n* d": f"<ul> <li>a</li> {b} {c} <li>d</li> </ul>",
        "* a\n    * b\n \n\n* c": f"<ul> <li> <p>a</p> <ul> <li>b</li> </ul> </li> {c} </ul>",
        "* a\n    * b\n\n    * c\n* d": f"<ul> <li>a <ul> {b} {c} </ul> </li> <li>d</li> </ul>",
        "> 1. a\n\n> 2. b": f"<blockquote> <ol> {a} {b} </ol> </blockquote>",
        ">> a\n\n>> b\n\n> c\n\nd": "<blockquote> <blockquote> <p>a</p> <p>b</p> </blockquote>"
        " <p>c</p> </blockquote> <p>d</p>",
        "*\ta\n\t1.\tb": "<ul> <li>a <ol> <li>b</li> </ol> </li> </ul>",
        "in\n1984. Then\n- so": "<p>in 1984._Then -_so</p>",
        "> a\n> 2. b": "<blockquote> <p>a 2._b</p> </blockquote>",
        "# a\n* b": "<h1>a</h1> <ul> <li>b</li> </ul>",
        "a\n==\n* b": "<h1>a</h1> <ul> <li>b</li> </ul>",
        "    a\n* b": "<pre><code>a </code></pre> <ul> <li>b</li> </ul>",
    }
    expected = {
        text: html.replace(" ", "\n").replace("_", " ")
        for text, html in expected.items()
    }
    assert evaluate_expression(spark, as_html, list(expected)) == expected


def test_emphasis_handles_delimiter_runs_and_unmatched_delimiters(spark, as_html):
    expected = {
        "***a* b** ___c__ d_": "<strong><em>a</em> b</strong> <em><strong>c</strong> d</em>",
        "***a**b* **c*d***": "<em><strong>a</strong>b</em> <strong>c<em>d</em></strong>",
        "**a****b** *c*d*e*": "<strong>a</strong><strong>b</strong> <em>c</em>d<em>e</em>",
        "**2 * 3**, (**a*b**)": "<strong>2 * 3</strong>, (<strong>a*b</strong>)",
        "***a * b***  \nc": "<strong><em>a * b</em></strong><br />\nc",
        "_snake_case_ __a _b_ c__": "<em>snake_case</em> <strong>a <em>b</em> c</strong>",
        "*a **b** c*, (*d*)": "<em>a <strong>b</strong> c</em>, (<em>d</em>)",
        "**Note *it*:**text": "<strong>Note <em>it</em>:</strong>text",
        'a*"b"*': 'a<em>"b"</em>',
        "**a* b": "*<em>a</em> b",
        "2 * 3 * 4 _ a_b_c": "2 * 3 * 4 _ a_b_c",
        "*a [b*](/c) `d*`": '*a <a href="/c">b*</a> <code>d*</code>',
    }
    expected = {text: f"<p>{html}</p>" for text, html in expected.items()}
    assert evaluate_expression(spark, as_html, list(expected)) == expected


def _generate_nested_emphasis(rng, depth):
    """Return (Markdown, HTML) for a random emphasis tree with a word in each element."""
    parts = [(word, word) for word in rng.choices(["a", "b_c", "d * e", "é1"])]
    for _ in range(rng.randint(0, 2) if depth else 0):
        width, tag = rng.choice([(1, "em"), (2, "strong")])
        delimiter, (text, html) = rng.choice("*_") * width, _generate_nested_emphasis(
            rng, depth - 1
        )
        parts.append((f"{delimiter}{text}{delimiter}", f"<{tag}>{html}</{tag}>"))
    rng.shuffle(parts)
    return tuple(map(" ".join, zip(*parts, strict=True)))


def test_renders_random_nested_emphasis(spark, as_html):
    rng = random.Random(0)
    expected = dict(_generate_nested_emphasis(rng, 6) for _ in range(2000))
    for text, html in evaluate_expression(spark, as_html, list(expected)).items():
        assert html == f"<p>{expected[text]}</p>", text


def test_renders_deeply_nested_markup(spark, as_html):
    span = '<a href="/u"><span class="spoiler"><code>x</code></span></a>'
    expected = {
        "^(_a ***[>!`x`!<](/u)*** b_)": (
            f"<p><sup><em>a <strong><em>{span}</em></strong> b</em></sup></p>"
        ),
        "> " * 5000
        + "a": "<blockquote>\n" * 5000
        + "<p>a</p>"
        + "\n</blockquote>" * 5000,
    }
    assert evaluate_expression(spark, as_html, list(expected)) == expected


def test_renders_heading_and_code_block_edge_cases(spark, as_html):
    expected = {
        "#Title": "<h1>Title</h1>",
        "# T #": "<h1>T</h1>",
        "a\n###  *b* ####  \nc": "<p>a</p>\n<h3><em>b</em></h3>\n<p>c</p>",
        "####### a # b \\#": "<h6># a # b #</h6>",
        "    a\n\n    b": "<pre><code>a\n\nb\n</code></pre>",
        "    a\n\n\n\t  b\n\nc\n\n    d": (
            "<pre><code>a\n\n\n  b\n</code></pre>\n<p>c</p>\n<pre><code>d\n</code></pre>"
        ),
        "    `a` \\* ![b](c) <http://d>": (
            "<pre><code>`a` \\* ![b](c) &lt;http://d&gt;\n</code></pre>"
        ),
        ">     a\n>\n>\n>     b": "<blockquote>\n<pre><code>a\n\n\nb\n</code></pre>\n</blockquote>",
        "> > a\n>> b": "<blockquote>\n<blockquote>\n<p>a\nb</p>\n</blockquote>\n</blockquote>",
        "\\# a\n\\- b\n\\> c\n1\\. \\{\\+\\} \\![d](e) \\f": (
            '<p># a\n- b\n&gt; c\n1. {+} !<a href="e">d</a> \\f</p>'
        ),
        None: None,
    }
    assert evaluate_expression(spark, as_html, list(expected)) == expected


def test_superscripts_nest_and_respect_element_boundaries(spark, as_html):
    expected = {
        "^(a ^(b) c)": "<sup>a <sup>b</sup> c</sup>",
        "(^(a (b) ^c))": "(<sup>a (b) <sup>c</sup></sup>)",
        "a^b^c ^^d ^^(e f) ^^": (
            "a<sup>b<sup>c</sup></sup> <sup><sup>d</sup></sup> <sup><sup>e f</sup></sup> ^^"
        ),
        "^(a *:(* `)` \\) b)": "<sup>a <em>:(</em> <code>)</code> ) b</sup>",
        "*^(a* *b)* ^(c\n\nd)": "<em>^(a</em> <em>b)</em> ^(c</p>\n<p>d)",
        "^(*a ^(b)*  \n[c](/d))": '<sup><em>a <sup>b</sup></em><br />\n<a href="/d">c</a></sup>',
    }
    expected = {text: f"<p>{html}</p>" for text, html in expected.items()}
    assert evaluate_expression(spark, as_html, list(expected)) == expected


def test_links_support_nested_brackets_and_all_syntax_variants(spark, as_html):
    expected = {
        "[a](http://x.org/a_(b_(c)))": '<a href="http://x.org/a_(b_(c))">a</a>',
        "([a](/(b)((c)d)) e)": '(<a href="/(b)((c)d)">a</a> e)',
        "[a](/b(c) [d](/e)": '[a](/b(c) <a href="/e">d</a>',
        '[a](/(b) "sad :(")': '<a href="/(b)" title="sad :(">a</a>',
        "[a [b [c]] `]`](/d) [[e](/f)]": (
            '<a href="/d">a [b [c]] <code>]</code></a> [<a href="/f">e</a>]'
        ),
        "![a [b]](/(c(d)))": '<img alt="a [b]" src="/(c(d))" />',
        """[a]( <http://b/c)> 'd "e"' )""": '<a href="http://b/c)" title="d &quot;e&quot;">a</a>',
        "[a](/*b*\\\\) [c]\n[c]: /d\n  'e'": '<a href="/*b*\\">a</a> <a href="/d" title="e">c</a>',
        "<a.b@c.test>": '<a href="mailto:a.b@c.test">a.b@c.test</a>',
        "[a](<javascript:b>) [a](javascript:b(c))": (
            "[a](&lt;javascript:b&gt;) [a](javascript:b(c))"
        ),
        "[a] ![b][c] [d]\n[a]:<http://e> (f)\n[C]: /(g(h)) 'i'\n[a]: /later": (
            '<a href="http://e" title="f">a</a> <img alt="b" src="/(g(h))" title="i" /> [d]'
        ),
    }
    expected = {text: f"<p>{html}</p>" for text, html in expected.items()}
    assert evaluate_expression(spark, as_html, list(expected)) == expected


def _nested_blockquote_html(depth, content):
    return "<blockquote>\n" * depth + f"<p>{content}</p>" + "\n</blockquote>" * depth


_NUM_REPEATS = 40_000
_LONG_MARKDOWN_CASES = {
    "items": (
        "* a\n" * _NUM_REPEATS,
        "<ul>\n" + "<li>a</li>\n" * _NUM_REPEATS + "</ul>",
    ),
    "quoted lines": (
        "> a\n" * _NUM_REPEATS,
        _nested_blockquote_html(1, "\n".join("a" * _NUM_REPEATS)),
    ),
    "lines in a deep quote": (
        ">" * _NUM_REPEATS + "a\n" * _NUM_REPEATS,
        _nested_blockquote_html(_NUM_REPEATS, "\n".join("a" * _NUM_REPEATS)),
    ),
    "gaps in a deep list": (
        "+ " * _NUM_REPEATS + "a" + "\n \n" * _NUM_REPEATS,
        "<ul>\n<li>\n" * (_NUM_REPEATS - 1)
        + "<ul>\n<li>a"
        + "\n".join(["</li>\n</ul>"] * _NUM_REPEATS),
    ),
    "loose items": (
        "* a\n\n" * _NUM_REPEATS,
        "<ul>\n" + "<li>\n<p>a</p>\n</li>\n" * _NUM_REPEATS + "</ul>",
    ),
    "emphasis": (
        "*a " * _NUM_REPEATS + "b" + " c*" * _NUM_REPEATS,
        f"<p>{'<em>a ' * _NUM_REPEATS}b{' c</em>' * _NUM_REPEATS}</p>",
    ),
    "superscripts": (
        "^(a" * _NUM_REPEATS + ")" * _NUM_REPEATS,
        f"<p>{'<sup>a' * _NUM_REPEATS}{'</sup>' * _NUM_REPEATS}</p>",
    ),
    "brackets": (
        f"{'[' * _NUM_REPEATS}{']' * _NUM_REPEATS}{'(' * _NUM_REPEATS}{')' * _NUM_REPEATS}",
        '<p><a href="{}{}">{}{}</a></p>'.format(
            *(bracket * (_NUM_REPEATS - 1) for bracket in "()[]")
        ),
    ),
    "references": (
        "".join(f"[{n}]," for n in range(_NUM_REPEATS))
        + "".join(f"\n[{n}]: {-n}" for n in range(_NUM_REPEATS)),
        "<p>"
        + "".join(f'<a href="{-n}">{n}</a>,' for n in range(_NUM_REPEATS))
        + "</p>",
    ),
}


@pytest.mark.parametrize("case", _LONG_MARKDOWN_CASES)
def test_renders_long_and_deeply_nested_markdown_in_linear_time(spark, as_html, case):
    (text, html), start = _LONG_MARKDOWN_CASES[case], time.monotonic()
    matches_expected = evaluate_expression(spark, as_html, [text])[text] == html
    assert matches_expected and time.monotonic() - start < 20


def test_tag_spoilers_handles_many_spans_in_linear_time(spark):
    start, n = time.monotonic(), 100_000
    html = (
        "<span class=spoiler>a</span>" * n + "<span class=spoiler>" * n + "</span>" * n
    )
    tagged = evaluate_expression(spark, tag_spoilers(F.col("text")), [html])[html]
    matches_expected = (
        tagged == "<spoiler>a</spoiler>" * n + "<spoiler>" * n + "</spoiler>" * n
    )
    assert matches_expected and time.monotonic() - start < 20


def test_fuzzed_markdown_renders_well_formed_html_with_one_element_per_spoiler(
    spark, as_html
):
    # Unlike HTML, XML does not allow vertical tabs or U+FFFE.
    fragments = [
        fragment for fragment in MARKUP_FRAGMENTS if fragment[0] not in "\v\ufffe"
    ]
    fragments += ["_", "    ", "1. ", "]("]
    fragments += [
        "![",
        "``",
        "<http://a",
        ">",
        "\n[a]: /b\n",
        "[a]",
        "\n==\n",
        "\n  * ",
        "\n> ",
    ]
    fragments += ["^(", "(", ")", "[", "]", "\n#", "\\", "'"]
    rendered = evaluate_expression(
        spark, as_html, brute_force.generate_fuzz_strings(fragments, 20_000)
    )
    for text, html in rendered.items():
        try:
            root = ElementTree.fromstring(f"<body>{html}</body>")
        except ElementTree.ParseError:
            pytest.fail(f"{text!r} became {html!r}")
        assert len(root.findall(".//span[@class='spoiler']")) == len(
            brute_force.spans(text)
        ), text
