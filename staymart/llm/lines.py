"""Corpus-wide removal of exact and near-duplicate lines.

Near duplicates are found with a segment-partition join (Li et al., 2011). Each line is indexed by `max_edits + 1`
disjoint segments, so `max_edits` edits leave at least one segment intact and close to its original position. Each
line probes the index with the few substrings that could match such a segment in a line of compatible length, and the
candidates are verified with banded bit-parallel edit distance.

Exact duplicates are removed first and lines are shuffled as hashes; text is joined back only for lines that share a
segment. A semi-join stops at each line's first match, so no pairs are emitted. Only column expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm.documents import (
    DOCUMENT_KEY,
    get_corpus_sort_order,
    select_key_and_text,
    get_unique_column_name,
    checkpoint_and_clean_shuffles,
    with_struct_fields,
    join_results,
)
from staymart.llm.edit_distance import (
    MAX_EDITS,
    MAX_KEPT_CLASSES,
    character_parities,
    projection_keys,
    within_edit_distance,
)
from staymart.llm.lookups import materialize_lookup


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_length: int = 30,
    skew_threshold: int = 64,
) -> DataFrame:
    """Deduplicate lines across the corpus, adding the remaining text and line counts to each document.

    Lines are split on line feeds and ordered by document id (nulls last), text hash and line number. A line is removed
    if any earlier line, kept or not, equals it, or is within `max_edits` edits of it and both have at least
    `min_length` code points; shorter lines are too similar for fuzzy matching to be meaningful. Blank lines are always
    kept. Rows with the same id and text are treated as one document and get the same result. Null or empty text counts
    as one blank line. The new columns are `n_lines`, `n_removed`, `n_near` (removed lines that are not exact
    duplicates) and `kept_text`.

    Segments shared by more than `skew_threshold` distinct lines are subdivided by `projection_keys` without losing
    any matches.
    """
    if not 0 <= max_edits <= MAX_EDITS or min_length <= max_edits:
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS}, and less than min_length"
        )
    first_occurrences = checkpoint_and_clean_shuffles(
        _find_first_occurrences(documents, _Segmentation(max_edits, min_length))
    )
    candidates = checkpoint_and_clean_shuffles(
        _find_candidate_lines(first_occurrences, skew_threshold)
    )
    near_duplicates = _find_near_duplicates(
        _join_candidate_text(candidates, documents, max_edits), max_edits
    )
    line_numbers = (
        first_occurrences.selectExpr("place.*", "false AS is_near")
        .unionByName(near_duplicates.selectExpr("place.*", "true AS is_near"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("collect_list(line_no) FILTER (WHERE NOT is_near) AS firsts"),
            F.expr("collect_set(line_no) FILTER (WHERE is_near) AS near"),
        )
    )
    numbers_col = get_unique_column_name(documents, "_numbers")
    lines_col = get_unique_column_name(documents, "_lines")
    joined = join_results(documents, line_numbers, numbers_col).withColumn(
        lines_col, _lines()
    )
    return with_struct_fields(
        joined, _build_dedup_result(F.col(lines_col), F.col(numbers_col))
    ).drop(numbers_col, lines_col)


@dataclass(frozen=True)
class _Segmentation:
    """Builds index keys and probe keys from the `line` and `length` columns.

    Lines of similar length form a length class with a common segment width. The first half of the segments is anchored
    at the start of the line and the rest at its end, so one set of probe keys covers every length in a class.
    """

    max_edits: int
    min_length: int

    def segments(self) -> Column:
        length_class = self._class_of(F.col("length"))
        return F.array(
            *(
                self._key(length_class, segment, 0)
                for segment in range(self.max_edits + 1)
            )
        )

    def probes(self) -> Column:
        """Return the probe keys for all lengths within `max_edits` of the line's, which span at most two classes."""
        min_class, max_class = (
            self._class_of(F.col("length") + delta)
            for delta in (-self.max_edits, self.max_edits)
        )
        extra_probes = F.when(
            max_class > min_class, self._probes_of(max_class)
        ).otherwise(F.array())
        return F.concat(self._probes_of(min_class), extra_probes)

    def _class_of(self, length: Column) -> Column:
        """Return the lower bound of the length class for `length`."""
        length = F.greatest(length, F.lit(self.min_length))
        return length - (length - self.min_length) % max(1, 8 * self.max_edits)

    def _probes_of(self, length_class: Column) -> Column:
        # Some intact segment has no more edits than segments on each side of it, which bounds its shift.
        max_shifts = [
            min(segment, self.max_edits - segment)
            for segment in range(self.max_edits + 1)
        ]
        segment_shifts = [
            (segment, shift)
            for segment, limit in enumerate(max_shifts)
            for shift in range(-limit, limit + 1)
        ]
        return F.array(
            *(
                self._key(length_class, segment, shift)
                for segment, shift in segment_shifts
            )
        )

    def _key(self, length_class: Column, segment: int, shift: int) -> Column:
        num_segments = self.max_edits + 1
        width = F.floor(length_class / num_segments).cast("int")
        start = (
            segment * width
            if 2 * segment < num_segments
            else F.col("length") - (num_segments - segment) * width
        )
        return F.xxhash64(
            length_class, F.lit(segment), F.substring("line", start + shift + 1, width)
        )


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\v\f\r")) == ""


def _find_first_occurrences(
    documents: DataFrame, segmentation: _Segmentation
) -> DataFrame:
    """Return each distinct line's first position (`place`), index keys (`segments`) and additional `probes`.

    Blank lines are skipped, and lines shorter than the minimum length get no keys.
    """
    meets_min_length = F.col("length") >= segmentation.min_length
    return (
        select_key_and_text(documents)
        .select(*DOCUMENT_KEY, F.posexplode(_lines()).alias("line_no", "line"))
        .filter(~_is_blank(F.col("line")))
        .withColumn("length", F.length("line"))
        .select(
            F.unhex(F.md5("line")).alias("digest"),
            F.struct(*get_corpus_sort_order(), "line_no").alias("place"),
            F.when(meets_min_length, segmentation.segments()).alias("segments"),
            F.when(meets_min_length, segmentation.probes()).alias("probes"),
        )
        .withColumn("probes", F.array_except("probes", "segments"))
        .groupBy("digest")
        .agg(F.min(F.struct("place", "segments", "probes")).alias("first"))
        .select("first.*")
    )


def _find_candidate_lines(
    first_occurrences: DataFrame, skew_threshold: int
) -> DataFrame:
    """Return candidate lines per document (`suspects`), with the `keys` where a probe hits another line's segment."""
    keys = first_occurrences.select(
        "place",
        "segments",
        F.posexplode(F.concat("segments", "probes")).alias("number", "key"),
    )
    keys = keys.selectExpr(
        "place.doc_id",
        "place.text_hash",
        "place.line_no",
        "key",
        "number < size(segments) AS own",
    )
    # Keep one more character class for every 16x increase in the number of lines sharing a segment.
    skew_level = F.ceil(F.log(16.0, F.col("lines") / skew_threshold)).cast("int")
    shared_keys = materialize_lookup(
        keys.groupBy("key")
        .agg(F.count("*").alias("lines"), F.max("own").alias("indexed"))
        .filter("lines > 1 AND indexed")
        .select(
            "key",
            F.least(F.greatest(skew_level, F.lit(0)), F.lit(MAX_KEPT_CLASSES)).alias(
                "crowding"
            ),
        )
    )
    return (
        keys.join(shared_keys, "key")
        .groupBy(*DOCUMENT_KEY, "line_no")
        .agg(F.collect_list(F.struct("key", "own", "crowding")).alias("keys"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("line_no", "keys")).alias("suspects"))
    )


def _join_candidate_text(
    candidates: DataFrame, documents: DataFrame, max_edits: int
) -> DataFrame:
    """Join candidate lines to their text, one row per probed `bucket`. `own` marks lines also indexed there."""
    return (
        join_results(documents.select("doc_id", "text"), candidates, "found")
        .filter("found IS NOT NULL")
        .select("found.*", _lines().alias("lines"))
        .selectExpr(
            *DOCUMENT_KEY,
            "inline(transform(suspects, one -> (one.line_no, one.keys, lines[one.line_no])))",
        )
        .toDF(*DOCUMENT_KEY, "line_no", "keys", "line")
        .distinct()
        .select(
            F.struct(*get_corpus_sort_order(), "line_no").alias("place"),
            "line",
            F.length("line").alias("length"),
            character_parities(F.col("line")).alias("parities"),
            "keys",
        )
        .select("*", F.inline("keys"))
        .withColumn(
            "part",
            F.explode(projection_keys(F.col("line"), F.col("crowding"), max_edits)),
        )
        .select(
            F.xxhash64("key", "part").alias("bucket"),
            "own",
            "place",
            "length",
            "parities",
            "line",
        )
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each line within `max_edits` edits of an earlier line, once per matching bucket."""
    probe = candidates.alias("probe")
    indexed = candidates.alias("indexed")
    passes_prefilter = F.expr(
        f"indexed.own AND bit_count(probe.parities ^ indexed.parities) <= {2 * max_edits}"
        f" AND abs(probe.length - indexed.length) <= {max_edits} AND indexed.place < probe.place"
    )
    is_match = F.when(
        passes_prefilter,
        within_edit_distance(F.col("probe.line"), F.col("indexed.line"), max_edits),
    )
    return probe.join(
        indexed, F.expr("probe.bucket = indexed.bucket") & is_match, "left_semi"
    ).select("place")


def _build_dedup_result(lines: Column, line_numbers: Column) -> Column:
    first_indices, near_dup_indices = (
        F.coalesce(indices, F.array())
        for indices in (line_numbers.firsts, line_numbers.near)
    )
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, idx: F.when(_is_blank(line), idx))
    )
    kept_indices = F.sort_array(
        F.concat(blank_indices, F.array_except(first_indices, near_dup_indices))
    )
    return F.struct(
        F.size(lines).cast("bigint").alias("n_lines"),
        (F.size(lines) - F.size(kept_indices)).cast("bigint").alias("n_removed"),
        F.size(near_dup_indices).cast("bigint").alias("n_near"),
        F.array_join(F.transform(kept_indices, lambda idx: lines[idx]), "\n").alias(
            "kept_text"
        ),
    )
