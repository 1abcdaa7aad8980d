"""Median regression with hierarchical backoff, which minimizes absolute error and is robust to outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.operators.groups import exact_percentiles
from vehiclepaths.workspace import materialize

Contexts = Sequence[Sequence[str]]


def _context_id(level: int, columns: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(level), *columns)


@dataclass(frozen=True)
class BackoffMedians:
    """Predicts the median of the most specific context with enough training examples.

    `contexts` lists grouping column sets from most to least specific. The `overall` median is the final fallback.
    """

    contexts: Contexts
    medians: DataFrame
    overall: float | None

    @classmethod
    def fit(
        cls, examples: DataFrame, contexts: Contexts, target: Column, min_examples: int
    ) -> BackoffMedians:
        """Fit exact medians of an integer-valued `target` for all levels in one pass."""
        context_ids = [
            F.struct(
                F.lit(level).alias("level"),
                _context_id(level, columns).alias("context"),
            )
            for level, columns in enumerate([*contexts, ()])
        ]
        exploded = examples.select(
            target.alias("target"), F.inline(F.array(*context_ids))
        )
        medians = exact_percentiles(
            exploded,
            ("context", "level"),
            "target",
            {"median": 50},
            count_as="examples",
        )
        is_overall = F.col("level") == len(contexts)
        supported_medians = materialize(
            medians.filter((F.col("examples") >= min_examples) | is_overall)
        )
        overall_row = supported_medians.filter(is_overall).first()
        return cls(contexts, supported_medians, overall_row and overall_row.median)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`, which is null only if the model had no training examples."""
        median_cols = [f"_median_{level}" for level in range(len(self.contexts))]
        for level, columns in enumerate(self.contexts):
            level_medians = self.medians.filter(F.col("level") == level).select(
                "context", F.col("median").alias(median_cols[level])
            )
            df = df.withColumn("context", _context_id(level, columns)).join(
                level_medians, "context", "left"
            )
        return df.withColumn(
            output_col, F.coalesce(*median_cols, F.lit(self.overall))
        ).drop("context", *median_cols)
