"""Multi-step rewrites of well-formed HTML, including bracket-matching passes.

The bracket-matching expression is large, and slow to build and plan. All bracket passes therefore
share a single copy of it, as branches of the same fold.
"""

from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotveil.functions.binding import bind
from plotveil.functions.nesting import (
    CLOSES,
    OPENS,
    nesting_depths,
    match_brackets_by_group,
)


class BracketPass(NamedTuple):
    """A rewrite step that matches brackets sharing the same parent element.

    `pieces(html)` tokenizes the text, or returns null to skip the pass; a token that starts with
    `<` is a tag. `step(piece)` returns the token's depth delta, as defined in `nesting.partners`.
    `rewrite(pieces, partners, at)` returns the replacement text for the token at index `at`.
    """

    pieces: Callable[[Column], Column]
    step: Callable[[Column], Column]
    rewrite: Callable[[Column, Column, Column], Column]


def inline_content_pattern(excluded_chars: str, elements: Collection[str]) -> str:
    """Build a capture group matching images, complete elements, and text without `excluded_chars`.

    No element may contain another with the same name. Each one then ends at the first end tag with
    its name, however deeply its content is nested.
    """
    element_patterns = [
        rf"<{name}\b(?:[^<]++|<(?!/{name}>))*+</{name}>" for name in elements
    ]
    return rf"((?:[^<{excluded_chars}]++|<img [^>]*+>|{'|'.join(element_patterns)})++)"


def _match_brackets_in_elements(
    pieces: Column, depth_delta: Callable[[Column], Column]
) -> Column:
    def tag_depth_delta(piece: Column) -> Column:
        is_start_tag = piece.startswith("<") & ~piece.endswith("/>")
        return (
            F.when(piece.startswith("</"), CLOSES)
            .when(is_start_tag, OPENS)
            .otherwise(0)
        )

    def match_brackets(tag_deltas: Column) -> Column:
        bracket_deltas = F.zip_with(
            pieces,
            tag_deltas,
            lambda piece, tag_delta: F.when(tag_delta == 0, depth_delta(piece)),
        )
        return bind(
            bracket_deltas,
            lambda deltas: match_brackets_by_group(nesting_depths(tag_deltas), deltas),
        )

    return bind(F.transform(pieces, tag_depth_delta), match_brackets)


def _dispatch_by_index(
    step_idx: Column, functions: Mapping[int, Callable], *args: Column
) -> Column:
    """Dispatch to the function for `step_idx`, building each distinct function's expression once."""
    when = F.when
    for function in dict.fromkeys(functions.values()):
        indices = [idx for idx, candidate in functions.items() if candidate is function]
        is_selected = (
            step_idx.isin(indices) if len(indices) > 1 else step_idx == indices[0]
        )
        result = when(is_selected, function(*args))
        when = result.when
    return result


def apply_steps_with_bracket_passes(
    html: Column, *steps: Callable[[Column], Column] | BracketPass
) -> Column:
    """Apply steps like `rewriting.apply_steps`; some, but not all, must be a `BracketPass`."""
    bracket_passes = {
        idx: step for idx, step in enumerate(steps) if isinstance(step, BracketPass)
    }
    plain_steps = {
        idx: step for idx, step in enumerate(steps) if idx not in bracket_passes
    }

    def apply_step(current: Column, step_idx: Column) -> Column:
        def dispatch(field_name: str, *args: Column) -> Column:
            functions = {
                idx: getattr(bracket_pass, field_name)
                for idx, bracket_pass in bracket_passes.items()
            }
            return _dispatch_by_index(step_idx, functions, *args)

        def apply_bracket_pass(pieces: Column) -> Column:
            def rewrite_all(partners: Column) -> Column:
                rewritten = F.transform(
                    pieces, lambda _, idx: dispatch("rewrite", pieces, partners, idx)
                )
                return F.array_join(rewritten, "")

            partners = _match_brackets_in_elements(
                pieces, lambda piece: dispatch("step", piece)
            )
            return F.when(pieces.isNull(), current).otherwise(
                bind(partners, rewrite_all)
            )

        return _dispatch_by_index(step_idx, plain_steps, current).otherwise(
            bind(dispatch("pieces", current), apply_bracket_pass)
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(steps) - 1)), html, apply_step)
