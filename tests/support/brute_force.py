"""Pure-Python reference implementations of the text rules, favouring clarity over performance."""

import itertools
import random
import re
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction

_WHITE_SPACE = " \t\n\v\f\r"

_CODE_OR_SPAN_PATTERN = re.compile(
    r"`[^`]*`"
    r"|>!(?P<inline>.+?)!<"
    r"|\[(?P<link>[^\[\]]*)\]\([/#]spoiler\)"
    r'|\[(?P<topic>[^\[\]]*)\]\([/#]s(?:poiler)?\s++(?:"(?P<quoted>[^"]*)"|(?P<bare>[^)]*))\)',
    re.DOTALL | re.ASCII,
)

# Private-use characters act as placeholders for the spoiler tags; no test input contains them.
_START, _END = "\ue000", "\ue001"


def generate_fuzz_strings(
    fragments: Sequence[str], count: int, max_pieces: int = 14
) -> list[str]:
    """Generate random concatenations of the fragments using a fixed seed."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_pieces)))
        for _ in range(count)
    ]


def tokenize(text: str) -> list[str]:
    """Lowercase the text and split it on ASCII whitespace."""
    return re.findall(r"\S+", text.lower(), re.ASCII)


def _replace_spans(text: str, replacement: Callable[[dict], str]) -> str:
    def replace_match(match: re.Match) -> str:
        group = match.lastgroup
        if group is None:
            return match[0]
        notation = group if group in ("inline", "link") else "topic"
        return replacement(
            {"notation": notation, "hidden": match[group], "topic": match["topic"]}
        )

    segments = re.split(r"(\n[ \t\r]*\n)", text)
    return "".join(
        _CODE_OR_SPAN_PATTERN.sub(replace_match, segment) for segment in segments
    )


def spans(text: str) -> list[dict]:
    """Extract the `notation`, `hidden` text and `topic` of each spoiler span."""
    matches = []
    _replace_spans(text, lambda span: matches.append(span) or "")
    return matches


def _escape_html(text: str) -> str:
    return (
        re.sub("&(?!amp;|lt;|gt;)", "&amp;", text)
        .replace("<", "&lt;")
        .replace(">", "&gt;")
    )


def plain_text(text: str, before: str = "", after: str = "") -> str:
    """Strip markup from a comment, wrapping each spoiler's text in `before` and `after`."""
    text = _replace_spans(text, lambda span: before + span["hidden"] + after)
    text = re.sub(r"(?m)^(>|-|\*|#{1,6}) ", "", text)
    text = re.sub(rf"\[([^\[\]]*)\]\([^){_START}{_END}]*\)", r"\1", text)
    for opening, closing in [("**", "**"), ("*", "*"), ("`", "`"), ("^(", ")")]:
        inner = f"[^\n{closing[0]}]"
        edge = f"[^ \n{closing[0]}]"
        pattern = f"{re.escape(opening)}({edge}(?:{inner}*{edge})?){re.escape(closing)}"
        text = re.sub(pattern, r"\1", text)
    text = _escape_html(re.sub(r"\^([A-Za-z0-9])", r"\1", text))
    return "\n".join(
        filter(None, (line.strip(_WHITE_SPACE) for line in text.split("\n")))
    )


def tagged_text(text: str) -> str:
    """Return `plain_text` with each spoiler wrapped in `<spoiler>` tags."""
    result = plain_text(text, _START, _END).replace(_END, "</spoiler>")
    for span in spans(text):
        topic = span["topic"] and _escape_html(span["topic"]).replace('"', "&quot;")
        tag = "<spoiler>" if topic is None else f'<spoiler topic="{topic}">'
        result = result.replace(_START, tag, 1)
    return result


def labelled_tokens(text: str) -> list[dict]:
    """Return each plain-text `token`, flagged as `hidden` if any character is inside a spoiler."""
    characters, hidden_mask, in_spoiler = "", [], False
    for character in plain_text(text, _START, _END):
        if character in (_START, _END):
            in_spoiler = character == _START
        else:
            characters += character
            hidden_mask.append(in_spoiler)
    return [
        {
            "token": match[0].lower(),
            "hidden": any(hidden_mask[match.start() : match.end()]),
        }
        for match in re.finditer(r"\S+", characters, re.ASCII)
    ]


def find_neighbour_pairs(
    rows: Iterable[tuple[int, str]], max_distance: float
) -> dict[tuple, float]:
    """Return the minimum Jaccard distance per id pair, where strictly below `max_distance`."""
    threshold, pairs = Fraction(str(max_distance)), {}
    token_sets = [(doc_id, set(tokenize(text or ""))) for doc_id, text in rows]
    for (a, a_tokens), (b, b_tokens) in itertools.combinations(token_sets, 2):
        if a != b and (overlap := len(a_tokens & b_tokens)):
            union_size = len(a_tokens) + len(b_tokens) - overlap
            if (
                union_size - overlap
            ) * threshold.denominator < union_size * threshold.numerator:
                pair = min(a, b), max(a, b)
                pairs[pair] = min(1 - overlap / union_size, pairs.get(pair, 1))
    return pairs


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest id in its connected component, ignoring self-loops."""
    groups: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b and b not in groups.get(a, ()):
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))
    return {node_id: min(group) for node_id, group in groups.items()}


def roc_auc(rows: Iterable[tuple[bool, float]]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    u_statistic = n_positive = n_negative = 0
    for _, ties in itertools.groupby(
        sorted(rows, key=lambda row: row[1]), lambda row: row[1]
    ):
        labels = [label for label, _ in ties]
        u_statistic += labels.count(True) * (n_negative + labels.count(False) / 2)
        n_positive += labels.count(True)
        n_negative += labels.count(False)
    return u_statistic / (n_positive * n_negative)
