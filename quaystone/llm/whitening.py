"""Whitens embeddings: afterwards all directions vary equally and independently.

Vectors become fixed-point integers, so sums and deviations are exact at any
scale.  Spark's block matrices do the rest: the rows, centred first, are indexed
into blocks; the transpose times the matrix gives the scatter; its eigenvectors,
found locally because they depend on the number of dimensions only, form the
whitening matrix, which then multiplies all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.llm.tables import materialize, read_table

# Fixed-point form of an entry c: floor(STEPS * c) + OFFSET.
STEPS = 64
OFFSET = 1_000_000

COMPONENTS = 16
BLOCK_ROWS = 1_024

# Row blocks that one task multiplies when a product sums over all rows.
BLOCKS_A_TASK = 16

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def fixed_point(vector: Column) -> Column:
    """The entries of ``vector`` as integers; NULL for a vector that is NULL or
    empty or holds an entry that is NULL, infinite or not a number."""
    limit = F.lit(float("inf"))
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == limit))
    return F.when((F.size(vector) > 0) & ~bad, F.transform(
        vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET))


def number_densely(df: DataFrame) -> DataFrame:
    """``df`` written with a column ``row`` that counts from 0 without gaps."""
    tagged = materialize(df.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    # One row per written partition: how many rows come before it.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    within = F.col("_at") - F.shiftleft(F.col("_part"), 33)
    return (tagged.join(F.broadcast(starts), part == F.col("_part"))
            .withColumn("row", F.col("_start") + within).drop("_at", "_part", "_start"))


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def block_matrix(rows: DataFrame, n: int, sums: list[int]) -> BlockMatrix:
    """``x`` of each numbered row less the mean ``sums / n``, as a block matrix."""
    centred = F.transform(F.arrays_zip(F.col("x"), _longs(sums).alias("s")),
                          lambda e: (e["x"] * n - e["s"]).cast("double") / n)
    vectors = rows.select("row", array_to_vector(centred).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")
                            ).toBlockMatrix(BLOCK_ROWS, len(sums))


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times ``matrix``, both of few columns.

    All row blocks add to one result block.  The sum is therefore split over
    tasks, which takes Spark's own ``multiply``: Python's has no argument for it."""
    splits = -(-matrix.numRowBlocks // BLOCKS_A_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def project(spark: SparkSession, matrix: BlockMatrix, weights: np.ndarray) -> BlockMatrix:
    """``matrix`` times a small local matrix."""
    local = Matrices.dense(*weights.shape, weights.ravel(order="F").tolist())
    return matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1),
                                       *weights.shape))


def whitening(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """``(weights, explained)`` of the strongest components.  Those without any
    variance have weights of zero."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    trace = np.trace(covariance)
    varies = values > len(covariance) * np.finfo(float).eps * max(trace, 0)
    weights = np.where(varies, vectors / np.sqrt(np.where(varies, values, 1)), 0)
    return weights, np.where(varies, values, 0) / (trace or 1)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component:

    ``vec_id``, ``component`` (from 1, strongest first), ``n`` (distinct vectors,
    which the statistics are taken over), ``deviation`` (exact sum over dimensions
    of ``(n * x - sum of x)`` squared; NULL beyond the range of a long),
    ``whitened`` (the coordinate; NULL for a component without variance),
    ``explained`` (its share of the total variance) and ``identity_error`` (the
    largest difference between the covariance of the coordinates and the identity).

    Vectors that are NULL or empty or hold NULL or non-finite entries are left
    out.  Repeated rows are returned as often as they come but count once in the
    statistics.  Vectors of different lengths raise a ``ValueError``.  Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    rows = number_densely(vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                                         fixed_point(F.col(vector_col)).alias("x")).where("x IS NOT NULL"))
    distinct = number_densely(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).select("x"))
    # One row per dimension.
    totals = (distinct.select(F.posexplode("x")).groupBy("pos")
              .agg(F.sum("col").alias("total"), F.count("col").alias("n")).orderBy("pos").collect())
    if not totals:
        return spark.createDataFrame([], RESULT)
    n, sums = totals[0]["n"], [t["total"] for t in totals]
    if any(t["n"] != n for t in totals):
        raise ValueError("vectors have different lengths")

    fitted = block_matrix(distinct, n, sums)
    weights, explained = whitening(scatter(fitted) / n, min(components, len(sums)))
    used = weights.any(axis=0)
    spread = scatter(project(spark, fitted, weights)) / n
    error = float(np.abs(spread - np.eye(len(used)))[np.ix_(used, used)].max()) if used.any() else None

    whole = project(spark, block_matrix(rows, n, sums), weights).toIndexedRowMatrix()
    placed = callMLlibFunc("getIndexedRows", whole._java_matrix_wrapper._java_model).toDF("row", "vector")
    square = F.transform(F.arrays_zip(F.col("x"), _longs(sums).alias("s")),
                         lambda e: e["x"] * n - e["s"])
    deviation = F.aggregate(square, F.lit(0).cast("long"),
                            lambda total, e: F.try_add(total, F.try_multiply(e, e)))
    shares = F.array(*[F.lit(float(v)) for v in explained])
    return (rows.select("vec_id", "row", deviation.alias("deviation"))
            .join(placed.select("row", vector_to_array("vector", "float64").alias("to")), "row")
            .select("vec_id", "deviation", F.posexplode("to").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation",
                    F.when(F.array(*map(F.lit, used.tolist()))[F.col("at")], F.col("whitened")).alias("whitened"),
                    shares[F.col("at")].alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of the ``embeddings`` table."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
