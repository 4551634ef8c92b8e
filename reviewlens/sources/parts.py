"""Reading the part files of one table whose columns or number types differ."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


def read_parts(spark: SparkSession, paths: str | Sequence[str]) -> list[DataFrame]:
    """The part files under ``paths`` as few tables, which together hold all columns and rows.

    Spark merges the schemas of the parts, so columns that some parts lack are
    null there.  It can't merge different number types, such as votes stored as
    double in one part and as long in another; the parts then come as several
    tables, for the caller to align.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    table = spark.read.parquet(*paths)
    files = sorted(table.inputFiles())
    if len(files) < 2:
        return [table]
    return [table for _, table in _mergeable(spark, files, paths)]


def _mergeable(spark: SparkSession, files: list[str], paths: list[str]) -> list[tuple[list[str], DataFrame]]:
    """Runs of files with one schema each.

    Spark reads the footers of many files in one job and merges them.  Where
    that fails the files are halved, so what costs a job is a change of types
    from one file to the next and not each file: exports change over time, and
    their files sort by it.  Neighbours that fit together are joined again.
    """
    try:
        return [(files, spark.read.option("mergeSchema", "true").parquet(*paths))]
    except (PySparkException, Py4JJavaError) as e:
        if "CANNOT_MERGE_SCHEMAS" not in str(e) or len(files) < 2:
            raise
    half = len(files) // 2
    first, second = (_mergeable(spark, part, part) for part in (files[:half], files[half:]))
    types = [{f.name: f.dataType for f in side.schema.fields} for side in (first[-1][1], second[0][1])]
    if all(types[1].get(name, kind) == kind for name, kind in types[0].items()):
        files = first[-1][0] + second[0][0]
        return [*first[:-1], *_mergeable(spark, files, files), *second[1:]]
    return [*first, *second]


def read_table(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """All part files under ``paths`` as one table, with absent columns null and number types widened."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), read_parts(spark, paths))
