"""Extract token features from product names and column values for the `token_votes` classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
)

from salesloom.functions.values import as_number
from salesloom.models.token_votes import WILDCARD
from salesloom.operators.cleaning import tidy
from salesloom.operators.filters import drop_incomplete_rows
from salesloom.operators.joins import null_safe_join, stack
from salesloom.workspace import stage

# Shape is a much weaker signal than an exact value match: sellers, managers and regions all have similar shapes.
_SHAPE_WEIGHT = 0.05


def extract_name_features(products: DataFrame, name_col: str) -> DataFrame:
    """Explode each product into one row per distinct lowercase word in `name_col`, plus `WILDCARD`. Drops `name_col`."""
    words = array_distinct(
        regexp_extract_all(lower(name_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    return products.withColumns(
        {"token": explode(array_append(words, WILDCARD)), "weight": lit(1.0)}
    ).drop(name_col)


def extract_column_features(columns: DataFrame, rows: DataFrame) -> DataFrame:
    """Expand each row of `columns` (`file_id`, `place`) into one row per token extracted from its cells in `rows`.

    The tokens are the column's text values and value shapes (`Aa Aa`, `9.9`), each weighted by its share
    of the distinct values, and one profile of the whole column: its most common shape and magnitude, and
    whether its values are unique, constant or repeating.
    """
    keys = ["file_id", "place"]
    cells = drop_incomplete_rows(
        tidy(rows.select("file_id", posexplode("cells").alias("place", "cell"))),
        ["cell"],
    )
    shape = col("cell")
    for pattern, symbol in (
        (r"\p{Lu}+", "A"),
        (r"[\p{L}\p{M}&&[^A]]+", "a"),
        ("[0-9]+", "9"),
    ):
        shape = regexp_replace(shape, pattern, symbol)
    value_counts = cells.groupBy(*keys, "cell").count()
    values = stage(
        value_counts.withColumns({"shape": shape, "number": expr(as_number("cell"))})
    )

    shapes = values.groupBy(*keys, "shape").agg(
        count("*").alias("spellings"),
        F.sum("count").alias("cells"),
        avg(log2(F.abs("number") + 1)).alias("magnitude"),
    )
    cardinality = "CASE sum(spellings) WHEN sum(cells) THEN 'unique' WHEN 1 THEN 'constant' ELSE 'repeating' END"
    dominant_shape = (
        "max(struct(cells, concat_ws(' ', shape, round(magnitude)) AS look)).look"
    )
    profiles = shapes.groupBy(*keys).agg(
        F.sum("spellings").alias("all_spellings"),
        expr(f"concat_ws(' ', 'outline', {dominant_shape}, {cardinality})").alias(
            "token"
        ),
    )
    value_tokens = stack(
        [
            shapes.selectExpr(
                *keys,
                "'shape ' || shape AS token",
                f"spellings * {_SHAPE_WEIGHT} AS spellings",
            ),
            values.where("number IS NULL").selectExpr(
                *keys, "'text ' || cell AS token", "1 AS spellings"
            ),
        ]
    )
    tokens = stack(
        [
            null_safe_join(value_tokens, profiles.drop("token"), keys).selectExpr(
                *keys, "token", "spellings / all_spellings AS weight"
            ),
            profiles.selectExpr(*keys, "token", f"{_SHAPE_WEIGHT} AS weight"),
            columns.selectExpr(*keys, f"'{WILDCARD}' AS token", "1e-6 AS weight"),
        ]
    )
    return null_safe_join(tokens, columns, keys)
