"""Array folds with string output and bracket matching, for arbitrarily nested markup.

Regular expressions can't track nesting depth, and Spark copies the entire accumulator at every step
of a fold. These functions run in time linear in the array length, apart from sorting.

Array arguments are referenced several times, so pass plain columns or values from `bind`.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotveil.functions.binding import bind

OPENS, CLOSES = 1, -1

# Items per chunk at each level. Each chunk holds up to 64 chunks of the next smaller size.
_CHUNK_SIZES = (64**3, 64**2, 64, 1)
# Depth subtracted at each barrier; too large for any number of opening brackets to cancel out.
_GROUP_DEPTH_OFFSET = 2**31


def fold_with_output(
    items: Column, initial_state: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Fold an array and return the final state, with the `output` strings of all states concatenated.

    The output is not accumulated in the state at every step. It is concatenated hierarchically in
    chunks, so that each character is copied a bounded number of times.
    """

    def prepend_output(previous: Column) -> Callable[[Column], Column]:
        return lambda current: current.withField(
            "output", F.concat(previous["output"], current["output"])
        )

    def fold_chunk(
        previous: Column, start: Column, end: Column, stride: int, *smaller_strides: int
    ) -> Column:
        def advance(state: Column, idx: Column) -> Column:
            if smaller_strides:
                return fold_chunk(
                    state, idx, F.least(idx + stride, end), *smaller_strides
                )
            return bind(merge(state, F.get(items, idx)), prepend_output(state))

        indices = F.sequence(start, end - 1, F.lit(stride))
        cleared_state = previous.withField("output", F.lit(""))
        return F.aggregate(indices, cleared_state, advance, prepend_output(previous))

    final_state = fold_chunk(initial_state, F.lit(0), F.size(items), *_CHUNK_SIZES)
    return F.when(F.size(items) == 0, initial_state).otherwise(final_state)


def _cumulative_count(steps: Column, value: Column) -> Column:
    """Return the running count of `value` in `steps` at each index."""

    def expand_runs(boundaries: Column) -> Column:
        def expand_run(boundary: Column, count: Column) -> Column:
            return F.array_repeat(
                count, boundary - F.coalesce(F.get(boundaries, count - 1), F.lit(0))
            )

        return F.flatten(F.transform(boundaries, expand_run))

    match_indices = F.transform(
        steps, lambda step, idx: F.when(step.eqNullSafe(value), idx)
    )
    return bind(
        F.concat(F.array_compact(match_indices), F.array(F.size(steps))), expand_runs
    )


def nesting_depths(steps: Column) -> Column:
    """Return each token's nesting depth, counting brackets as inside; see `partners` for `steps`."""

    def compute_depths(counts: Column) -> Column:
        def depth_at(step: Column, idx: Column) -> Column:
            n_opened, n_closed, n_barriers = (
                counts[type_idx][idx] for type_idx in range(3)
            )
            return (
                n_opened
                - n_closed
                + step.eqNullSafe(CLOSES).cast("int")
                - n_barriers * _GROUP_DEPTH_OFFSET
            )

        return F.transform(steps, depth_at)

    step_types = F.lit([OPENS, CLOSES, None])
    return bind(
        F.transform(step_types, lambda step_type: _cumulative_count(steps, step_type)),
        compute_depths,
    )


def _sort_with_index(keys: Column) -> Column:
    """Return structs of `key` and its original index `at`, sorted by both."""
    entries = F.transform(
        keys, lambda key, idx: F.struct(key.alias("key"), idx.alias("at"))
    )
    return F.sort_array(entries)


def _map_to_original_order(
    sorted_entries: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(entry, rank)` to each entry from `_sort_with_index` and restore the original order."""
    indexed = F.transform(
        sorted_entries,
        lambda entry, rank: F.struct(entry["at"], func(entry, rank).alias("it")),
    )
    return F.sort_array(indexed)["it"]


def partners(steps: Column) -> Column:
    """Return the index of the matching bracket for each token, or null if there is none.

    Each step is a depth delta: `OPENS`, `CLOSES`, 0 for any other token, or null for a barrier that
    no pair may span. A closing bracket matches the most recent unclosed opening bracket. The two
    alternate at any given depth, so sorting by depth makes matching brackets adjacent.
    """

    def match_pairs(sorted_entries: Column) -> Column:
        def find_partner(entry: Column, rank: Column) -> Column:
            candidate = F.get(sorted_entries, rank + F.get(steps, entry["at"]))
            return F.when(candidate["key"] == entry["key"], candidate["at"])

        return _map_to_original_order(sorted_entries, find_partner)

    bracket_depths = F.zip_with(
        nesting_depths(steps), steps, lambda depth, step: F.when(step != 0, depth)
    )
    return bind(_sort_with_index(bracket_depths), match_pairs)


def match_brackets_by_group(group_keys: Column, steps: Column) -> Column:
    """Match brackets like `partners`, but only among tokens with the same group key."""

    def match_pairs(sorted_entries: Column) -> Column:
        def restore_order(partner_ranks: Column) -> Column:
            def find_partner_in_group(entry: Column, rank: Column) -> Column:
                candidate = F.get(sorted_entries, F.get(partner_ranks, rank))
                return F.when(candidate["key"] == entry["key"], candidate["at"])

            return _map_to_original_order(sorted_entries, find_partner_in_group)

        sorted_steps = F.transform(
            sorted_entries, lambda entry: F.get(steps, entry["at"])
        )
        return bind(bind(sorted_steps, partners), restore_order)

    return bind(_sort_with_index(group_keys), match_pairs)
