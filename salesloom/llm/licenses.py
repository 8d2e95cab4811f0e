"""License scan: an exact set-similarity join of text blocks with templates, using only built-in functions.

For each template, text is split into sliding windows (blocks) that start every *stride* words and are two
strides long. The stride is the template length rounded up to a power of two, with a minimum of 8, so a
notice always fits entirely in one block regardless of its position or line breaks. A block matches if it
contains at least `threshold` of the template's distinct words.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Words are
ordered by corpus frequency, rarest first. Blocks and templates are joined on their prefix tokens in that
order, length and positional filters prune pairs that cannot reach the required overlap, and the rest are
verified. The filters produce no false negatives.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from salesloom.llm.frames import ascii_lower, literal_table
from salesloom.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, Template
from salesloom.workspace import stage

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MIN_STRIDE = 8


class _PrefixEntry(NamedTuple):
    """Index entry for one token of a template's prefix. A token is a word's rank in the global frequency order."""

    stride: int
    token: int
    place: int
    needed: int
    tokens: list[int]
    phrase: list[str]
    label: str
    verbatim: bool


_PREFIX_ENTRY_SCHEMA = (
    "stride int, token int, place int, needed int, tokens array<int>, phrase array<string>, label string, "
    "verbatim boolean"
)


def _tokenize_template(template: Template) -> list[str]:
    words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
    if not words:
        raise ValueError(f"the template for {template.label!r} has no words")
    return words


def _project_to_vocabulary(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Tokenize each row, replacing out-of-vocabulary words with null to save space while preserving positions."""
    text = ascii_lower(coalesce(col("text").cast("string"), lit("")))
    words = transform(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda word: when(word.isin(vocabulary), word),
    )
    rows = docs.select(
        monotonically_increasing_id().alias("row_id"), "doc_id", words.alias("words")
    )
    return rows.withColumn("n_words", size("words").cast("long"))


def _sort_by_frequency(projected: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    counts = dict(
        projected.select(explode("words").alias("word"))
        .dropna()
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    templates: Sequence[Template], ranked_words: list[str], bar: Fraction
) -> list[_PrefixEntry]:
    entries = []
    for template in templates:
        phrase = _tokenize_template(template)
        tokens = sorted({ranked_words.index(word) + 1 for word in phrase})
        min_overlap = len(tokens) if template.verbatim else math.ceil(bar * len(tokens))
        stride = max(_MIN_STRIDE, 1 << (len(phrase) - 1).bit_length())
        for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
            entries.append(
                _PrefixEntry(
                    stride,
                    token,
                    position,
                    min_overlap,
                    tokens,
                    phrase,
                    template.label,
                    template.verbatim,
                )
            )
    return entries


def _find_candidate_blocks(
    projected: DataFrame, index: Sequence[_PrefixEntry], ranked_words: list[str]
) -> DataFrame:
    """Return the blocks that contain a prefix token of any template, with their sorted `block_tokens`."""

    def has_prefix_token(words: Column, entries: Sequence[_PrefixEntry]) -> Column:
        return arrays_overlap(
            words, lit(sorted({ranked_words[entry.token - 1] for entry in entries}))
        )

    def build_blocks(stride: int) -> Column:
        def slice_block(start: Column) -> Column:
            words = F.slice("words", start + 1, 2 * stride)
            return struct(
                lit(stride).alias("stride"),
                start.alias("block_start"),
                words.alias("words"),
            )

        all_blocks = transform(
            sequence(lit(0), size("words") - 1, lit(stride)), slice_block
        )
        return F.filter(
            all_blocks,
            lambda block: has_prefix_token(
                block["words"], [e for e in index if e.stride == stride]
            ),
        )

    block_array = concat(*map(build_blocks, sorted({entry.stride for entry in index})))
    blocks = projected.select(
        "row_id",
        "doc_id",
        inline(when(has_prefix_token(col("words"), index), block_array)),
    )
    distinct_words = array_distinct(array_compact("words"))
    tokens = transform(
        distinct_words, lambda word: array_position(lit(ranked_words), word).cast("int")
    )
    return blocks.withColumn("block_tokens", sort_array(tokens))


def _match_templates(blocks: DataFrame, index: Sequence[_PrefixEntry]) -> DataFrame:
    min_overlap = min(entry.needed for entry in index)
    prefix = expr(
        f"slice(block_tokens, 1, greatest(size(block_tokens) - {min_overlap} + 1, 0))"
    )
    probes = blocks.select("*", posexplode(prefix).alias("block_place", "token"))
    pairs = probes.join(
        broadcast(literal_table(blocks.sparkSession, index, _PREFIX_ENTRY_SCHEMA)),
        ["stride", "token"],
    )

    length_filter = expr("size(block_tokens) >= needed")
    positional_filter = expr(
        "least(size(block_tokens) - block_place, size(tokens) - place) >= needed"
    )
    overlap = array_intersect("tokens", "block_tokens")
    is_first_shared_token = array_min(overlap) == col("token")
    verified = pairs.where(length_filter & positional_filter).where(
        is_first_shared_token & (size(overlap) >= col("needed"))
    )

    phrase_offsets = "filter(sequence(0, stride - 1), i -> slice(words, i + 1, size(phrase)) <=> phrase)"
    matches = verified.select(
        "row_id",
        "doc_id",
        "label",
        "verbatim",
        array_join("phrase", " ").alias("template"),
        col("block_start").cast("long").alias("block_start"),
        (size(overlap) / size("tokens")).alias("containment"),
        expr(f"transform({phrase_offsets}, i -> bigint(block_start + i))").alias(
            "starts"
        ),
    )
    return matches.where("NOT verbatim OR size(starts) > 0")


class LicenseScan(NamedTuple):
    """The result of a license scan. Word positions are zero-based.

    `blocks` has one row per matching block and template: `doc_id`, `label`, `verbatim`, `template`,
    `block_start`, `containment`, and `starts`, the positions of exact phrase matches that begin in the
    first half of the block.

    `documents` has one row per input row: `doc_id` and `n_words`; `n_base`, `first_word`, `last_word` and
    `base_labels`, which summarize verbatim template matches; the `labels` of all matching templates; and
    the highest containment as `score`. Labels are distinct, sorted and comma-separated. For rows with no
    match, labels are empty, positions are null and the score is 0.
    """

    blocks: DataFrame
    documents: DataFrame


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = LICENSE_NAMES + LICENSE_NOTICES,
    threshold: float = 0.85,
) -> LicenseScan:
    """Search the full text of each document for `templates`. Templates are broadcast, so text is not shuffled.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text is
    treated as empty. Each row is scanned independently, including duplicates and rows with a null id.
    Duplicate templates count once, and other columns are ignored.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError("a scan needs at least one template and a threshold in (0, 1]")
    templates = list(dict.fromkeys(templates))
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_template(template)}
    )
    projected = stage(_project_to_vocabulary(docs, vocabulary))
    ranked_words = _sort_by_frequency(projected, vocabulary)
    index = _build_prefix_index(
        templates, ranked_words, Fraction(threshold).limit_denominator(10_000)
    )
    matches = _match_templates(
        _find_candidate_blocks(projected, index, ranked_words), index
    )

    totals = matches.groupBy("row_id").agg(
        expr("sum(size(starts)) FILTER (WHERE verbatim)").alias("n_base"),
        expr("min(array_min(starts)) FILTER (WHERE verbatim)").alias("first_word"),
        expr("max(array_max(starts)) FILTER (WHERE verbatim)").alias("last_word"),
        expr(
            "array_join(sort_array(collect_set(if(verbatim, label, NULL))), ',')"
        ).alias("base_labels"),
        expr("array_join(sort_array(collect_set(label)), ',')").alias("labels"),
        F.max("containment").alias("score"),
    )
    documents = projected.drop("words").join(totals, "row_id", "left").drop("row_id")
    unmatched_defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0}
    return LicenseScan(matches.drop("row_id"), documents.fillna(unmatched_defaults))
