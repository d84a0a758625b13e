"""Bit-pack small integer columns to reduce row width during a sort.

Every column of a shuffled row takes eight bytes, regardless of its range. Adjacent columns are packed into one word,
each using only the bits its observed range needs. Packing is lossless and preserves sort order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 63


class _PackedField(NamedTuple):
    """A column encoded as an offset from `lowest`. The highest code is reserved for null, so nulls sort last."""

    name: str
    lowest: int
    bits: int

    @property
    def null_code(self) -> int:
        return 2**self.bits - 1


@dataclass(frozen=True)
class Packing:
    """A bit-packing layout. `columns` lists the packed words and pass-through columns in the original column order."""

    columns: Sequence[str]
    words: Mapping[str, Sequence[_PackedField]]

    @classmethod
    def of(cls, df: DataFrame) -> "Packing":
        """Build a layout valid for the values in `df`. Only bigint columns whose range fits in a word are packed."""
        bigint_columns = [
            name for name, data_type in df.dtypes if data_type == "bigint"
        ]
        bounds = (
            F.array(
                *(F.coalesce(agg_func(name), F.lit(0)) for agg_func in (F.min, F.max))
            )
            for name in bigint_columns
        )
        fields = {
            name: _PackedField(
                name, min_value, (max_value - min_value + 1).bit_length()
            )
            for name, (min_value, max_value) in zip(
                bigint_columns, df.select(*bounds).first() or ()
            )
        }
        columns, words, free_bits = [], {}, 0
        for name in df.columns:
            field = fields.get(name)
            if field is None or field.bits > _WORD_BITS:
                columns.append(name)
                free_bits = 0
                continue
            if field.bits > free_bits:
                columns.append(f"_word_{len(words)}")
                free_bits = _WORD_BITS
            words.setdefault(columns[-1], []).append(field)
            free_bits -= field.bits
        return cls(columns, words)

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the packable columns with their packed words."""

        def pack_word(fields: Sequence[_PackedField]) -> Column:
            word = F.lit(0).cast("bigint")
            for field in fields:
                code = F.coalesce(
                    F.col(field.name) - field.lowest, F.lit(field.null_code)
                )
                word = F.shiftleft(word, field.bits).bitwiseOR(code)
            return word

        source_columns = (
            field.name for fields in self.words.values() for field in fields
        )
        return df.withColumns(
            {name: pack_word(fields) for name, fields in self.words.items()}
        ).drop(*source_columns)

    def unpack(self, df: DataFrame) -> DataFrame:
        """Replace the packed words with the original columns."""
        decoded_columns = {}
        for name, fields in self.words.items():
            shift = sum(field.bits for field in fields)
            for field in fields:
                shift -= field.bits
                code = F.shiftright(name, shift).bitwiseAND(field.null_code)
                decoded_columns[field.name] = F.when(
                    code != field.null_code, code + field.lowest
                )
        return df.withColumns(decoded_columns).drop(*self.words)
