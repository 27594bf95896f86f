"""Access to the stored tables and the typed views the operators work on.

Every table is one Parquet dataset named ``<name>.parquet`` inside a folder
given by the caller.  The helpers here select only the columns an operator
needs, so the Parquet scan reads no other column, and they put every
validity rule in one place.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefield.functions.columns import is_finite


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def point_validity(x: Column, y: Column) -> Column:
    """A planar point is usable when both coordinates are finite."""
    return is_finite(x) & is_finite(y)


def usable_points(points: DataFrame, *more: Column) -> DataFrame:
    """Usable planar points as (point_id, set_id, x, y, more...), coordinates as stored.

    Spark compares -0.0 and 0.0 as equal in grouping and join keys, so equal
    locations meet whatever the sign of a zero.
    """
    return points.where(point_validity(F.col("x"), F.col("y"))).select(
        "point_id", "set_id", "x", "y", *more
    )


def load_usable_points(spark: SparkSession, tables_dir: str, *more: Column) -> DataFrame:
    return usable_points(table(spark, tables_dir, "points"), *more)


def vector_problem(coords: Column, dims: Column) -> Column:
    """First problem of a vector for its set's dimension, or null if usable."""
    bad_element = F.exists(coords, lambda v: ~is_finite(v))
    return (
        F.when(coords.isNull(), F.lit("missing"))
        .when(F.size(coords) != dims, F.lit("wrong_length"))
        .when(bad_element, F.lit("bad_element"))
    )


def vectors_with_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors with their set's dimension.

    The set registry is a small fixed table; the join lets adaptive
    execution broadcast it once its size is known.
    """
    sets = table(spark, tables_dir, "point_sets").select("set_id", "dims")
    vectors = table(spark, tables_dir, "vectors").select("vec_id", "set_id", "coords")
    return vectors.join(sets, "set_id", "left")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors as (vec_id, set_id, dims, coords)."""
    return vectors.where(
        vector_problem(F.col("coords"), F.col("dims")).isNull()
        & F.col("dims").isNotNull()
    ).select(
        "vec_id",
        "set_id",
        "dims",
        F.transform("coords", lambda v: v + F.lit(0.0)).alias("coords"),
    )


def load_usable_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_vectors(vectors_with_dims(spark, tables_dir))
