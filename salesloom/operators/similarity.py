"""An edit-distance similarity join that finds every match without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, levenshtein, lit, xxhash64

from salesloom.operators.joins import null_safe_join, stack
from salesloom.workspace import stage, stage_with_count

# Strings up to this length are indexed by their deletion variants, whose number grows quickly with length.
_SHORT_TEXT_LENGTH = 32

# A segment shared by more targets than this is too common to use as a join key.
_COMMON_SIGNATURE_THRESHOLD = 16


def find_fuzzy_matches(
    probes: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Return every `probe` and `target` pair within `max_distance` edits, with its `distance`.

    Both inputs must hold distinct, non-null strings. Only pairs from `find_candidate_pairs` are compared.
    """
    pairs = find_candidate_pairs(probes, targets, max_distance)
    distance = levenshtein("probe", "target", max_distance).alias("distance")
    return pairs.select("probe", "target", distance).where("distance >= 0").distinct()


def find_candidate_pairs(
    probes: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Return the `probe` and `target` pairs that share a signature, including all within k = `max_distance` edits.

    Matching short strings become equal after at most k deletions from each. Long strings are split into k + 1
    segments, of which k edits leave at least one intact. If that segment is common, such as a prefix shared by
    many company names, it is removed from both strings instead of being joined on. The remainders are still
    within k edits and are processed in the same way.
    """
    if not 0 <= max_distance <= _SHORT_TEXT_LENGTH:
        raise ValueError(
            f"the edit distance must be between 0 and {_SHORT_TEXT_LENGTH}"
        )
    probes = probes.selectExpr("probe", "probe AS rest")
    targets = targets.selectExpr("target", "target AS rest")
    probe_signatures, target_signatures = [], []
    while True:
        probe_segments = _generate_segments(
            probes.where(length("rest") > _SHORT_TEXT_LENGTH - max_distance),
            max_distance,
            leeway=max_distance,
        )
        target_segments = _generate_segments(
            targets.where(length("rest") > _SHORT_TEXT_LENGTH), max_distance, leeway=0
        )
        common_df, num_common = stage_with_count(
            target_segments.groupBy("signature")
            .count()
            .where(col("count") > _COMMON_SIGNATURE_THRESHOLD)
        )
        probe_signatures += [
            _generate_deletion_variants(
                probes.where(length("rest") <= _SHORT_TEXT_LENGTH + max_distance),
                max_distance,
            ),
            probe_segments,
        ]
        target_signatures.append(
            _generate_deletion_variants(
                targets.where(length("rest") <= _SHORT_TEXT_LENGTH), max_distance
            )
        )
        target_signatures.append(
            null_safe_join(target_segments, common_df, ["signature"], "left_anti")
            if num_common
            else target_segments
        )
        if not num_common:
            break
        probes = _remove_common_segments(probe_segments, common_df, "probe")
        targets = _remove_common_segments(target_segments, common_df, "target")
    # Force a sort-merge join: signatures multiply the rows, so the input sizes could wrongly trigger a broadcast.
    target_index = stack(
        df.select("target", "signature") for df in target_signatures
    ).hint("merge")
    return stack(df.select("probe", "signature") for df in probe_signatures).join(
        target_index, "signature"
    )


def _generate_deletion_variants(df: DataFrame, max_distance: int) -> DataFrame:
    """Generate a signature for each variant of `rest` with up to `max_distance` characters deleted.

    Deleting from left to right, and only the first in a run of equal characters, limits duplicate variants.
    """
    variants = df.withColumn("start", lit(1))
    for _ in range(max_distance):
        # A position past the end leaves the string unchanged.
        positions = variants.selectExpr(
            "*", "explode(sequence(start, length(rest) + 1)) AS place"
        )
        after_deletion = expr(
            "concat(substr(rest, 1, place - 1), substr(rest, place + 1))"
        )
        run_starts = positions.where(
            "place = start OR substr(rest, place, 1) != substr(rest, place - 1, 1)"
        )
        variants = run_starts.withColumns(
            {"rest": after_deletion, "start": col("place")}
        ).drop("place")
    return variants.withColumn("signature", xxhash64("rest"))


def _generate_segments(df: DataFrame, max_distance: int, leeway: int) -> DataFrame:
    """Generate segment signatures for `rest`, letting the target length and segment offsets vary by up to `leeway`."""
    start, end = (
        f"int(({index_expr}) * length DIV {max_distance + 1})"
        for index_expr in ("piece", "piece + 1")
    )
    segments = (
        df.selectExpr(
            "*",
            f"explode(sequence(length(rest) - {leeway}, length(rest) + {leeway})) AS length",
        )
        .selectExpr("*", f"explode(sequence(0, {max_distance})) AS piece")
        .selectExpr(
            "*",
            f"{end} - {start} AS size",
            f"explode(sequence({start} - {leeway}, {start} + {leeway})) AS at",
        )
        .where("at >= 0 AND at + size <= length(rest)")
    )
    return segments.withColumn(
        "signature", expr("xxhash64(length, piece, substr(rest, at + 1, size))")
    )


def _remove_common_segments(
    segments: DataFrame, common_df: DataFrame, text_col: str
) -> DataFrame:
    remainder_expr = "concat(substr(rest, 1, at), substr(rest, at + size + 1)) AS rest"
    return stage(
        null_safe_join(segments, common_df, ["signature"], "left_semi")
        .selectExpr(text_col, remainder_expr)
        .distinct()
    )
