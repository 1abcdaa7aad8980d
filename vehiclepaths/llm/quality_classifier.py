"""Score document quality with gradient-boosted trees trained on text metrics.

Features are extracted once, in the JVM. Training and scoring both use the resulting small feature
vectors, so no text is shuffled or sent to Python, and a document's score depends only on its text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.functions.arrays import bind
from vehiclepaths.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from vehiclepaths.llm.measures import RATIOS, compute_text_metrics
from vehiclepaths.llm.sampling import bounded_sample, random_position
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.workspace import materialize

FEATURES = ("n_words", "n_lines", *RATIOS)
MAX_EXAMPLES = 100_000


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, len(FEATURES))


def extract_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `FEATURES` values for each input row, materialized to the shared directory.

    All features are 0 for null or empty text, and long text is not truncated. Other columns are
    ignored, and empty input produces empty output.
    """
    features = bind(
        compute_text_metrics(F.col("text")),
        lambda metrics: F.array(*[metrics[name].cast("double") for name in FEATURES]),
    )
    return materialize(docs.select("doc_id", features.alias("features")))


def train(
    features_df: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> GradientBoostedTrees:
    """Fit trees to `labels` (`doc_id`, `quality`) on a deterministic sample of at most `max_examples` rows.

    Labels other than 0 and 1, or with no matching document, are ignored. Multiple labels for the same
    document are averaged into one example. With no labels, every score is 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    examples = materialize(join_summary(features_df, valid_labels, ["doc_id"]))
    position = random_position(0, "doc_id", "features")
    sample = bounded_sample(
        examples, max_examples, position, "features", "quality"
    ).toArrow()
    return fit_boosted_trees(
        _to_feature_matrix(sample["features"]), sample["quality"].to_numpy()
    )


def score(features_df: DataFrame, model: GradientBoostedTrees) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each input row, even if its id is null or duplicated."""

    @F.arrow_udf("double")
    def predict_probability(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    return features_df.select("doc_id", predict_probability("features").alias("score"))
