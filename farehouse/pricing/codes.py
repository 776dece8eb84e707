"""Ordinal encoding: map each category to its zero-based index in its feature's category list."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at

from farehouse.files.scratch import materialize
from farehouse.operators.frames import explode_records
from farehouse.operators.joins import broadcast_if_small
from farehouse.operators.running import with_running_total, with_sorted_blocks
from farehouse.schemas import CATEGORICAL_FEATURES

# Maximum number of categories to inline as query literals; larger sets use a lookup table.
MAX_LISTED_CATEGORIES = 256


@dataclass(frozen=True)
class InlineCategoryEncoder:
    """Low-cardinality encoder that uses literal maps to avoid a join."""

    categories: Mapping[str, Sequence[str]]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Encode the four categorical features, mapping null or unseen values to null."""
        return rows.withColumns(
            {name: self._code(name) for name in CATEGORICAL_FEATURES}
        )

    def _code(self, feature: str) -> Column:
        categories = list(self.categories[feature])
        indices = lit(list(range(len(categories)))).cast("array<int>")
        code_map = map_from_arrays(lit(categories).cast("array<string>"), indices)
        return try_element_at(code_map, col(feature))


@dataclass(frozen=True)
class JoinCategoryEncoder:
    """High-cardinality encoder that joins a table of ``feature``, ``category`` and ``code``."""

    table: DataFrame

    def encode(self, rows: DataFrame) -> DataFrame:
        """Encode the four categorical features, mapping null or unseen values to null."""
        columns = rows.columns
        for name in CATEGORICAL_FEATURES:
            codes = self.table.filter(col("feature") == name).select("category", "code")
            rows = (
                rows.join(broadcast_if_small(codes.toDF(name, "_code")), name, "left")
                .withColumn(name, col("_code"))
                .select(*columns)
            )
        return rows


CategoryEncoder = InlineCategoryEncoder | JoinCategoryEncoder


def fit_category_encoder(rows: DataFrame) -> CategoryEncoder:
    """Index each feature's categories in code-point order. Categories must not be null."""
    categories = (
        rows.select(*CATEGORICAL_FEATURES)
        .distinct()
        .select(
            explode_records(
                {"feature": name, "category": col(name)}
                for name in CATEGORICAL_FEATURES
            )
        )
        .distinct()
    )
    first_rows = categories.orderBy("category").take(MAX_LISTED_CATEGORIES + 1)
    if len(first_rows) <= MAX_LISTED_CATEGORIES:
        categories_by_feature = {name: [] for name in CATEGORICAL_FEATURES}
        for feature, category in first_rows:
            categories_by_feature[feature].append(category)
        return InlineCategoryEncoder(categories_by_feature)
    return JoinCategoryEncoder(materialize(assign_category_codes(categories)))


def assign_category_codes(categories: DataFrame) -> DataFrame:
    """Add ``code`` to distinct (``feature``, ``category``) rows. Scales to high cardinality."""
    blocks = with_sorted_blocks(categories, "category")
    ranked_df = with_running_total(
        blocks, lit(1), "category", col("block"), ["feature"]
    )
    return ranked_df.selectExpr(*categories.columns, "int(running_total - 1) AS code")
