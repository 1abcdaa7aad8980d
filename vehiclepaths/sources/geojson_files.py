"""Write one named FeatureCollection file per selection, entirely on executors and with no size limit.

Spark's built-in writers cannot set output file names. Tasks therefore first write the features to
temporary part files, with a large selection split across many tasks. The part files are then
concatenated by a byte copy in constant memory, and the result is renamed into place so that readers
never see a partial file.

Each Feature is written on its own line, so a file of any size can be read back in parallel.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths import workspace
from vehiclepaths.defaults import MATCH_ALL
from vehiclepaths.functions import arrays
from vehiclepaths.functions.geojson import COLLECTION_SUFFIX, COLLECTION_PREFIX
from vehiclepaths.operators.joins import repartition_by_keys
from vehiclepaths.sources import filesystem

EXTENSION = ".geojson"
_MAX_NAME_LENGTH = 200
_SEPARATOR = b",\n"


def file_name(*parts: Column) -> Column:
    """Build a selection's logical file name by joining `parts`, using ALL for nulls."""
    string_parts = [F.coalesce(part.cast("string"), F.lit(MATCH_ALL)) for part in parts]
    return F.concat(F.concat_ws("_", *string_parts), F.lit(EXTENSION))


def encode_file_name(*parts: Column) -> Column:
    """Build a percent-encoded `file_name` that is safe and unique on disk.

    Escapes slashes and other unsafe characters, underscores within an id, an id that is literally
    ALL, and a leading character that would hide the file. Names too long for the file system are
    truncated and suffixed with their hash.
    """

    def escape(part: Column) -> Column:
        encoded = F.url_encode(part.cast("string"))
        for character in "_+*":
            encoded = F.replace(
                encoded, F.lit(character), F.lit(f"%{ord(character):X}")
            )
        return F.regexp_replace(
            encoded, rf"\A{MATCH_ALL}\z", f"%{ord(MATCH_ALL[0]):X}{MATCH_ALL[1:]}"
        )

    def truncate(name: Column) -> Column:
        hashed = F.concat(
            F.left(name, F.lit(_MAX_NAME_LENGTH // 2)),
            F.lit("~"),
            F.sha2(name, 256),
            F.lit(EXTENSION),
        )
        return F.when(F.length(name) > _MAX_NAME_LENGTH, hashed).otherwise(name)

    return arrays.bind(
        F.regexp_replace(file_name(*map(escape, parts)), r"\A(?=[_.])", "~"), truncate
    )


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_part_files(
    pieces_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one part file per `disk_name` in each sorted batch, and record its name in the `piece` column."""
    fs, parts_dir = _resolve_filesystem(pieces_uri)
    for batch in batches:
        part_names = []
        for _, group in groupby(batch["disk_name"].to_pylist()):
            part_name = uuid.uuid4().hex
            count = len(list(group))
            with fs.open_output_stream(f"{parts_dir}/{part_name}") as sink:
                sink.write(
                    _SEPARATOR.join(
                        batch["feature"].slice(len(part_names), count).to_pylist()
                    )
                )
            part_names += [part_name] * count
        yield batch.drop_columns("feature").append_column(
            "piece", pa.array(part_names, pa.string())
        )


def _merge_part_files(
    pieces_uri: str, output_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each row's part files (`pieces`) into its output file and yield the input unchanged. Safe to retry."""
    parts_fs, parts_dir = _resolve_filesystem(pieces_uri)
    output_fs, output_dir = _resolve_filesystem(output_uri)
    for batch in batches:
        for name, part_names in zip(
            batch["disk_name"].to_pylist(), batch["pieces"].to_pylist()
        ):
            temp_path = f"{output_dir}/.{uuid.uuid4().hex}.partial"
            with output_fs.open_output_stream(temp_path) as sink:
                sink.write(COLLECTION_PREFIX.encode())
                for index, part_name in enumerate(part_names):
                    sink.write(_SEPARATOR if index else b"\n")
                    with parts_fs.open_input_stream(
                        f"{parts_dir}/{part_name}"
                    ) as source:
                        shutil.copyfileobj(source, sink)
                sink.write(f"\n{COLLECTION_SUFFIX}\n".encode())
            output_fs.move(temp_path, f"{output_dir}/{name}")
        yield batch


def write_feature_collections(
    selections: DataFrame,
    features: DataFrame,
    name_col: Column,
    output_dir: str,
    measures: Sequence[Column | str] = (),
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Write one file per row of `selections`, including empty selections, and return a manifest.

    `name_col`, usually built by `encode_file_name`, is evaluated on both DataFrames and assigns each
    `feature` to a file. Existing files with the same name are overwritten. The manifest has each file's
    `disk_name`, its `feature_count`, and the `totals` aggregated over the `measures` of its features.
    """
    spark = selections.sparkSession
    parts_dir = workspace.new_folder(spark, "geojson-pieces")
    for directory in (parts_dir, output_dir):
        filesystem.make_dirs(spark, directory)
    pieces_uri = filesystem.to_absolute_uri(spark, parts_dir)
    output_uri = filesystem.to_absolute_uri(spark, output_dir)

    named_features = features.select(
        name_col.alias("disk_name"), F.col("feature").cast("binary"), *measures
    )
    part_schema = (
        named_features.drop("feature").schema.toNullable().add("piece", "string")
    )
    manifest = (
        named_features.hint("rebalance", "disk_name")
        .sortWithinPartitions("disk_name", "feature")
        .mapInArrow(partial(_write_part_files, pieces_uri), part_schema)
        .unionByName(
            selections.select(name_col.alias("disk_name")), allowMissingColumns=True
        )
        .groupBy("disk_name")
        .agg(
            F.collect_set("piece").alias("pieces"),
            F.count("piece").alias("feature_count"),
            *totals,
        )
    )
    merge_parts = partial(_merge_part_files, pieces_uri, output_uri)
    merged = repartition_by_keys(manifest, "pieces", "disk_name").mapInArrow(
        merge_parts, manifest.schema.toNullable()
    )
    return workspace.materialize(merged.drop("pieces"))
