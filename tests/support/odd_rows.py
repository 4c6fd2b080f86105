"""A small snapshot of edge cases. All data is synthetic, including the malformed lines."""

from tests.support.forum import (
    MISSING,
    make_comment,
    make_comment_line,
    exported,
    parse_utc_timestamp,
    make_post,
    make_post_line,
)

_WORDS = [f"word{index}" for index in range(60)]

_TEXTS = [
    "",
    " \t\r\n",
    "[deleted]",
    "()[bare link]",
    "Same >!twist!<",
    "Same >!twist!<",
    "same >!twist!<",
    '[Finale & "Co"](/s it sinks) and [ FINALE ](#spoiler "again") [](/spoiler)',
    "`>!code!<` &gt;!escaped!&lt; [no](/s) >!open\n\nparagraph!<",
    "> **Quoted** ^(small) [link](http://example.org/>!inside!<)\r\n* <b>typed</b> &amp; R&D",
    "Café\u00a0ΟΔΟΣ İz 😀 >!два  слова!<x",
    " ".join(_WORDS),
    " ".join(_WORDS[:59]),
    " ".join(_WORDS[:57]),
    " ".join(_WORDS[:54]),
    " ".join(_WORDS[:45]),
    " ".join(reversed(_WORDS)).upper(),
]

_COMMUNITIES = ["books", "Books", "month", "others", "films", "games", "zines", "Ünï"]


def _make_typed_comments() -> list[dict]:
    month_end = parse_utc_timestamp("2018-06-30T23:59:59.999999")
    return [
        *(
            make_comment(n, text, parent_comment_id=n - 1)
            for n, text in enumerate(_TEXTS, start=1)
        ),
        *(
            make_comment(n, f">!end {n}!<", subreddit=name)
            for n, name in enumerate(_COMMUNITIES, 30)
        ),
        make_comment(40, ">!stored twice!<"),
        make_comment(40, ">!stored twice!<"),
        make_comment(40, "then edited", score=9),
        make_comment(41, ">!before!<", parent_comment_id=30, created=month_end),
        make_comment(
            41, "after", parent_comment_id=8, created=parse_utc_timestamp("2018-07-01")
        ),
        make_comment(42, "[removed]", author="[deleted]", parent_comment_id=42),
        make_comment(43, ">!notice!<", author="AutoModerator", parent_comment_id=44),
        make_comment(44, distinguished="", parent_comment_id=43),
        make_comment(45, score=-(2**31), permalink="/c/45"),
        make_comment(
            46, ">!no post!<", post_id=99, created=parse_utc_timestamp("2018-10-01")
        ),
        make_comment(
            47, ">!a week later!<", post_id=2, created=parse_utc_timestamp("2018-06-21")
        ),
        make_comment(
            48,
            ">!too early!<",
            post_id=3,
            created=parse_utc_timestamp("1969-12-31T23:59:59.5"),
        ),
        make_comment(2**62, ">!huge id!<", parent_comment_id=-1),
        make_comment(-1, post_id=4),
    ]


def _make_typed_posts() -> list[dict]:
    return [
        make_post(1),
        make_post(1),
        make_post(2, spoiler=True),
        make_post(2, selftext="[it ends](#spoiler)"),
        make_post(3, title="SPOILERS\0"),
        make_post(4, title="no spoilers"),
        make_post(5, over_18=True, title=""),
        make_post(6, subreddit=None),
    ]


def _make_export_rows() -> list[dict]:
    return [
        *(
            exported(
                n,
                text,
                contains_spoiler=[True, False, None][n % 3],
                created=f"2018-06-{n + 1:02}T00:30:00.25{['Z', '+05:30', '-11:00'][n % 3]}",
                export_name=f"run {n % 4}/a=b",
                subreddit=_COMMUNITIES[n % 4],
            )
            for n, text in enumerate(_TEXTS)
        ),
        exported(11, " ".join(_WORDS[1:]), distinguished="moderator"),
        exported(20, "one id", created=""),
        exported(20, "One id", created="2018-02-30T00:00:00Z"),
        exported(
            21, "&gt;!x!&lt;", created="2018-06-15 00:00:00", contains_spoiler=True
        ),
        exported(22, created="2019-01-01T00:00:00Z", subreddit="zines", permalink=""),
        exported(22, created="2019-01-01T00:00:00Z", subreddit="zines", permalink=""),
    ]


def _make_comment_lines() -> list[str]:
    return [
        *(make_comment_line(n, body=text) for n, text in enumerate(_TEXTS, start=1)),
        *(
            make_comment_line(n, body=f">!{n}!<", subreddit=c)
            for n, c in enumerate(_COMMUNITIES, 30)
        ),
        make_comment_line(id=666, gilded=True, score="-12", created_utc="1530403200"),
        make_comment_line(
            id="t1_ZZ", body="nul\0 inside", score=None, created_utc=1530403199.9
        ),
        make_comment_line(
            41, body="nul inside", parent_id="t1_zz", media={"id": [], "body": 1}
        ),
        make_comment_line(2, body=">!fetched again!<", score=False),
        make_comment_line(42, author=None),
        make_comment_line(43, body=MISSING),
        make_comment_line(44, score=2**31),
        make_comment_line(id="ab!c"),
        make_comment_line(45)[:-9],
        make_comment_line(46).replace('"', "'"),
        "\0" + make_comment_line(47),
        "",
        "[]",
        "null",
        "{}",
    ]


def _make_post_lines() -> list[str]:
    return [
        make_post_line(1),
        make_post_line(1, spoiler=True, score=2**40),
        make_post_line(2, title=MISSING, selftext="a\0b", subreddit_id="", gilded=""),
        make_post_line(
            3, title="t\0", subreddit=None, subreddit_id="t5_a", over_18=None
        ),
        make_post_line(4, selftext=None),
        make_post_line(5, over_18="yes"),
        "  ",
    ]


def _make_dump_rows(prefix: str, lines: list[str]) -> list[dict]:
    return [
        {"line_id": n, "file_name": f"{prefix}_2018-0{4 + n % 4}", "line": line}
        for n, line in enumerate(lines)
    ]


_HTML_SAMPLES = [
    "",
    '<p><span class="a spoiler" topic="T">x <span>y</span></span> < <EM>z</EM></p>',
    "</span><SPAN CLASS='spoiler'><span class=spoiler>deep</SPAN><span class=spoilers>open",
    '<pre class="spoiler">&amp;<abbr><a href="x">link</a><br/></pre>',
]

_INDEX_PAGES = [
    (
        "comments",
        '<a href="./RC_1.xz"><A HREF = ./RC_2><a href=\'./RC_1.xz\'><a href="./RS_1">',
    ),
    (
        "comments",
        '<!-- <a href="./RC_3"> --><area href="./RC_4"><a data-href="./RC_5">',
    ),
    ("submissions", '<a href="./RS_1"><a href="./rs_2">'),
    (
        "submissions",
        '<a href="./RS_2016-02-29.gz"><a href="./RS_2017-02-29"><a href=./RS_2016-13>',
    ),
    ("submissions", None),
    ("other", '<a href="./RC_6">'),
]

_FILE_PATHS = [
    "comments/RC_1.xz",
    "comments/RC_2._COPYING_",
    "comments/old/RC_2",
    "comments/",
    "RS_1",
]
_FILE_PATHS += ["comments/RC_2015-12", "comments/RS_2015-10", "comments/RC_2015-12.GZ"]


def tables() -> dict[str, list[dict]]:
    """Return the snapshot's rows, keyed by table name."""
    return {
        "forum_comments": _make_typed_comments(),
        "forum_posts": _make_typed_posts(),
        "exported_comments": _make_export_rows(),
        "comment_lines": _make_dump_rows("RC", _make_comment_lines()),
        "post_lines": _make_dump_rows("RS", _make_post_lines()),
        "comment_html": [
            {"id": n // 2, "html": html} for n, html in enumerate(_HTML_SAMPLES)
        ],
        "index_pages": [
            {"page_id": n, "kind": kind, "html": html}
            for n, (kind, html) in enumerate(_INDEX_PAGES)
        ],
        "stored_files": [
            {"file_path": f"/dumps/{name}", "size_bytes": n}
            for n, name in enumerate(_FILE_PATHS)
        ],
        "allowlist": [
            {"line_no": n, "line": line}
            for n, line in enumerate(
                [" books\t", "", "books", "FILMS", "month\r", "nowhere"]
            )
        ],
        "documents": [
            {"doc_id": n, "text": text} for n, text in enumerate([None, *_TEXTS])
        ],
    }
