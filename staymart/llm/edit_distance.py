"""Column expressions for edit distance: a banded bit-parallel check and signatures for candidate filtering."""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EDITS = 6
MAX_KEPT_CLASSES = 4


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between `left` and `right`, in code points, is at most `max_edits`.

    Only a band of `2 * max_edits + 1` diagonals of the distance matrix is needed. Its vertical deltas are stored in
    two bit vectors that shift down one row per column (Myers, 1999; Hyyrö, 2003). The distance is tracked along the
    diagonal ending in the last cell, where it never decreases, so a pair stops early once it exceeds `max_edits`.
    """
    band_width = 2 * max_edits + 1
    band_mask = F.lit(2**band_width - 1)

    def verify_pair(pair: Column) -> Column:
        def advance_state(state: Column, match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(state.plus) + state.plus).bitwiseXOR(
                state.plus
            )
            diagonal_zero = (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(state.minus)
                .bitwiseAND(band_mask)
            )
            return _bind_once(
                diagonal_zero, lambda diagonal_zero: shift_band(state, diagonal_zero)
            )

        def shift_band(state: Column, diagonal_zero: Column) -> Column:
            horizontal_plus = state.minus.bitwiseOR(
                F.bitwise_not(diagonal_zero.bitwiseOR(state.plus))
            )
            horizontal_minus = diagonal_zero.bitwiseAND(state.plus)
            shifted = F.shiftright(diagonal_zero, 1)
            return F.struct(
                horizontal_minus.bitwiseOR(
                    F.bitwise_not(shifted.bitwiseOR(horizontal_plus))
                )
                .bitwiseAND(band_mask)
                .alias("plus"),
                shifted.bitwiseAND(horizontal_plus).alias("minus"),
                (
                    state.distance
                    + 1
                    - F.getbit(diagonal_zero, max_edits + pair.surplus)
                ).alias("distance"),
            )

        def process_column(state: Column, col_idx: Column) -> Column:
            matches = (
                F.get(pair.rows, col_idx + bit - max_edits) == pair.columns[col_idx]
                for bit in range(band_width)
            )
            match_mask = sum(
                F.when(is_match, 1 << bit).otherwise(0)
                for bit, is_match in enumerate(matches)
            )
            next_state = _bind_once(
                match_mask, lambda match_mask: advance_state(state, match_mask)
            )
            return F.when(state.distance > max_edits, state).otherwise(next_state)

        top_padding_mask = 2**max_edits - 1
        initial_state = F.struct(
            (band_mask - top_padding_mask).alias("plus"),
            F.lit(top_padding_mask).alias("minus"),
            F.abs(pair.surplus).alias("distance"),
        )
        col_indices = F.transform(pair.columns, lambda _, idx: idx)
        return (
            F.aggregate(col_indices, initial_state, process_column).distance
            <= max_edits
        )

    length_diff = F.length(left) - F.length(right)
    char_arrays = _split_characters(left).alias("rows"), _split_characters(right).alias(
        "columns"
    )
    return _bind_once(F.struct(*char_arrays, length_diff.alias("surplus")), verify_pair)


def character_parities(text: Column) -> Column:
    """Return a 64-bit parity signature. Each character flips one bit, so one edit changes at most two bits."""

    def flip_bit(acc: Column, char: Column) -> Column:
        return acc.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(char))
        )

    return F.aggregate(_split_characters(text), F.lit(0).cast("bigint"), flip_bit)


def projection_keys(text: Column, num_kept_classes: Column, max_edits: int) -> Column:
    """Return blocking keys such that any two strings within `max_edits` edits share at least one.

    `num_kept_classes` ranges from 0 to `MAX_KEPT_CLASSES`. The alphabet is split into
    `2 * max_edits + num_kept_classes` classes. An edit affects at most two, so in at least `num_kept_classes` classes
    both strings have the same characters in the same order. One key is emitted per combination of that many classes.
    Keeping more classes produces more keys, but makes each key more selective.
    """
    num_classes = 2 * max_edits + num_kept_classes

    def compute_class_hashes(chars: Column) -> Column:
        def hash_class(class_id: Column) -> Column:
            return F.xxhash64(
                class_id,
                F.filter(chars, lambda char: F.ascii(char) % num_classes == class_id),
            )

        return F.transform(F.sequence(F.lit(0), num_classes - 1), hash_class)

    def build_keys(class_hashes: Column) -> Column:
        def hash_combination(mask: Column) -> Column:
            return F.xxhash64(
                F.filter(
                    class_hashes, lambda _, class_id: F.getbit(mask, class_id) == 1
                )
            )

        return F.transform(
            _class_combination_masks(max_edits)[num_kept_classes], hash_combination
        )

    keys = _bind_once(
        _bind_once(_split_characters(text), compute_class_hashes), build_keys
    )
    return F.when(num_kept_classes > 0, keys).otherwise(
        F.array(F.lit(0).cast("bigint"))
    )


def _class_combination_masks(max_edits: int) -> Column:
    """Return the bit masks of all character class combinations, indexed by the number of kept classes."""
    masks_by_size = (
        (
            sum(1 << class_id for class_id in subset)
            for subset in combinations(range(2 * max_edits + size), size)
        )
        for size in range(MAX_KEPT_CLASSES + 1)
    )
    return F.array(
        *(F.expr(f"array({', '.join(map(str, masks))})") for masks in masks_by_size)
    )


def _split_characters(text: Column) -> Column:
    return F.when(text != "", F.split(text, "")).otherwise(F.array())


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]
