"""Whitening of embedding tables with MLlib's distributed block matrices.

The distinct vectors, centred and indexed, form a block matrix.  Its transpose
times itself gives the scatter matrix, whose eigenvectors are found locally (it
only has a row and column for each dimension), and a second block product
projects every vector on the leading components, scaled to unit variance.
"""

from __future__ import annotations

from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.tables import stored

#: Components with a smaller share of the largest one's variance are rounding errors.
LEAST_VARIANCE = 1e-11
RESULT = "id {id}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def with_row_index(df: DataFrame) -> DataFrame:
    """Add ``index``, which numbers rows from 0 without gaps.

    ``df`` must be a stored table with ``at``, made by ``monotonically_increasing_id``:
    its upper bits number the partition that wrote the row, its lower 33 bits the row.
    """
    part = F.shiftright("at", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(part).count()
    bases = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    index = F.col("base") + F.col("at").bitwiseAND((1 << 33) - 1)
    return df.withColumn("part", part).join(bases, "part").withColumn("index", index).drop("at", "part", "base")


def block_matrix(rows: DataFrame, dimensions: int, rows_per_block: int) -> BlockMatrix:
    """Block matrix of ``index`` and ``vector`` (an array of doubles)."""
    vectors = rows.select("index", array_to_vector("vector").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).toBlockMatrix(rows_per_block, dimensions)


def scatter(matrix: BlockMatrix, blocks_per_task: int = 16):
    """The transpose of ``matrix`` times itself, as a local array.

    The product is one block; the rows it sums over are split among tasks, a
    setting that Spark's Python method does not pass on.
    """
    turned = matrix.transpose()
    splits = max(1, -(-matrix.numRows() // (matrix.rowsPerBlock * blocks_per_task)))
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def principal_components(covariance, components: int):
    """Falling eigenvalues and their unit eigenvectors (columns), at most ``components`` with variance."""
    import numpy as np

    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    kept = np.flatnonzero(values > LEAST_VARIANCE * max(values[-1], 0))[::-1][:components]
    return values[kept], vectors[:, kept]


def whiten(
    vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "vector", rows_per_block: int = 4_096
) -> DataFrame:
    """Every row's vector on the leading principal components, each with unit variance.

    ``vectors`` holds integer arrays (fixed-point numbers), so that means and
    deviations are exact however rows are spread.  Means and covariances are over
    the distinct vectors, each counted once.  Returns for each row and component,
    numbered from 1: ``id``, ``component``, ``n`` (distinct vectors), ``deviation``
    (the squared distance of n times the vector from the sum of all; null beyond 64
    bits), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (the largest entry by which the covariance of the whitened
    vectors misses the identity).

    Rows whose array is null, empty or holds a null take no part, nor do arrays of
    another length than the most frequent one (the longest of those that tie).
    Rows that repeat an id, and those without one, all stay.  Components without
    variance are left out, so equal vectors only, or no rows, give no rows.
    """
    import numpy as np

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    session = vectors.sparkSession
    empty = session.createDataFrame([], RESULT.format(id=rows.schema["id"].dataType.simpleString()))
    size = F.size("vector").alias("size")
    common = rows.groupBy(size).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return empty
    dimensions = common["size"]
    distinct = rows.where(F.size("vector") == dimensions).select("vector").distinct()
    points = stored(distinct.withColumn("at", F.monotonically_increasing_id()), "points")
    n = points.count()
    totals = points.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("total"))
    sums = F.lit([r["total"] for r in totals.orderBy("i").collect()])

    off = F.zip_with("vector", sums, lambda x, total: x * n - total)
    square = lambda x: x.cast("decimal(19,0)") * x.cast("decimal(19,0)")
    zero = F.lit(0).cast("decimal(38,0)")
    deviation = F.aggregate("off", zero, lambda s, x: (s + square(x)).cast("decimal(38,0)")).try_cast("long")
    centred = with_row_index(points).withColumn("off", off)
    centred = stored(
        centred.select("index", deviation.alias("deviation"), F.col("vector").alias("of"), F.transform("off", lambda x: x / n).alias("vector")),
        "centred",
    )

    matrix = block_matrix(centred, dimensions, rows_per_block)
    covariance = scatter(matrix) / n
    values, axes = principal_components(covariance, components)
    if not len(values):
        return empty
    whitening = Matrices.dense(dimensions, len(values), (axes / np.sqrt(values)).ravel(order="F"))
    whitening = BlockMatrix(session.sparkContext.parallelize([((0, 0), whitening)]), dimensions, len(values))
    projected = matrix.multiply(whitening).toIndexedRowMatrix()
    # The rows as a DataFrame; the matrix's own property would pass them through Python.
    projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    white = stored(projected.select("index", vector_to_array("vector").alias("vector")), "whitened")
    spread = scatter(block_matrix(white, len(values), rows_per_block)) / n
    error = float(np.abs(spread - np.eye(len(values))).max())

    found = centred.select("index", "deviation", "of").join(white, "index")
    explained = F.lit((values / np.trace(covariance)).tolist())
    return (
        rows.join(found.select("deviation", "of", F.col("vector").alias("white")), rows["vector"] == F.col("of"))
        .select("id", "deviation", F.posexplode("white").alias("i", "whitened"))
        .select(
            "id",
            (F.col("i") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, "i").alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
