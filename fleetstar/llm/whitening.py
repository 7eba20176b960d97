"""Whitens embeddings: rotates and scales them so that their leading components are uncorrelated.

Embeddings are rounded to a grid first. Equal grid vectors are grouped, so that each distinct
one is fitted and whitened once, whatever the number of its copies; the results are then
joined back to all rows. In the fit a vector weighs one, or as much as it has copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.text import read_table, ship_by_value
from fleetstar.session import stored

COMPONENTS, STEPS = 4, 256
# Components with less than this share of the largest variance are rounding errors.
_LEAST_SHARE = 1e-12


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def grid_vectors(vectors: DataFrame, key: str, vector: str, steps: int) -> DataFrame:
    """The key, `x` (entries in whole steps, rounded down) and a digest of x, without vectors that are null or hold null, NaN or infinity."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    x = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * steps).cast("long"))
    rows = vectors.where(F.col(vector).isNotNull() & finite).select(F.col(key), x.alias("x"))
    return rows.withColumn("digest", F.md5(F.array_join(F.col("x").cast("array<string>"), " ").cast("binary")))


def covariance(distinct: DataFrame, means: np.ndarray, weight: float) -> np.ndarray:
    """Covariance of the vectors x about their means, each weighing `w`; every task multiplies its own rows."""
    dimensions = len(means)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            centred = _matrix(batch.column("x"), dimensions) - means
            total += (centred * batch.column("w").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(dimensions), pa.int32()), "row": pa.array(list(total), pa.list_(pa.float64()))})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": rows["i"][:1], "row": [np.sum(np.stack(rows["row"]), axis=0)]})

    sums = distinct.select("x", "w").mapInArrow(multiply, "i int, row array<double>").groupBy("i").applyInPandas(add, "i int, row array<double>")
    return np.array([row["row"] for row in sums.orderBy("i").collect()]) / weight


def principal_components(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit vectors as rows; the largest entry of each is positive."""
    values, vectors = np.linalg.eigh((matrix + matrix.T) / 2)
    values, vectors = values[::-1], vectors[:, ::-1].T
    held = values > max(values[0], 0.0) * _LEAST_SHARE
    values, vectors = values[held][:components], vectors[held][:components]
    largest = np.abs(vectors).argmax(axis=1)
    return values, vectors * np.sign(vectors[np.arange(len(vectors)), largest])[:, None]


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, steps: int = STEPS, weigh_copies: bool = False) -> DataFrame:
    """One row per vector and component, the first component having the largest variance.

    Columns: the key; component; n, the weight of all fitted vectors; deviation, the sum over
    dimensions of (n * x - sum of x) squared, exactly; whitened, the component's value at unit
    variance; explained, its share of all variance; identity_error, how far the covariance of
    all whitened values is from the identity at most.

    Vectors that are null or hold null, NaN or infinity have no rows, nor have those whose
    length is not the most frequent one (of equally frequent ones, the longest). Components
    without variance are left out, so an empty table, or one with a single distinct vector, gives
    no rows. Repeated keys are whitened each. Other columns are left out.
    """
    spark = vectors.sparkSession
    rows = stored(grid_vectors(vectors, key, vector, steps))
    grouped = stored(rows.groupBy("digest", "x").agg(F.count("*").alias("copies")))
    lengths = grouped.groupBy(F.size("x").alias("d")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), F.desc("d")).first()
    result = f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if lengths is None or not lengths["d"]:
        return spark.createDataFrame([], result)
    dimensions = lengths["d"]
    distinct = grouped.where(F.size("x") == dimensions).select("digest", "x", (F.col("copies") if weigh_copies else F.lit(1)).cast("long").alias("w"))
    n = distinct.agg(F.sum("w")).first()[0]
    by_dimension = distinct.select("w", F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum(F.col("w") * F.col("c")).alias("s"))
    sums = np.array([row["s"] for row in by_dimension.orderBy("i").collect()], np.int64)
    means = sums / n
    matrix = covariance(distinct, means, n)
    values, axes = principal_components(matrix, components)
    if not len(values):
        return spark.createDataFrame([], result)
    explained = [float(share) for share in values / np.trace(matrix)]
    scaled, squares = axes / np.sqrt(values)[:, None], sum(int(s) ** 2 for s in sums)
    largest = int(np.abs(sums).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), dimensions)
            # Python's integers take over where sums of products may outgrow 64 bits.
            most = int(np.abs(x).max(initial=0))
            exact = x if dimensions * most * max(most, largest) < 1 << 63 else x.astype(object)
            own, mixed = (exact * exact).sum(axis=1).tolist(), (exact @ sums).tolist()
            deviation = [Decimal(n * n * a - 2 * n * b + squares) for a, b in zip(own, mixed, strict=True)]
            white = (x - means) @ scaled.T
            yield pa.RecordBatch.from_arrays([batch.column("digest"), batch.column("w"), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(white), pa.list_(pa.float64()))], names=["digest", "w", "deviation", "white"])

    fitted = stored(distinct.mapInArrow(project, "digest string, w long, deviation decimal(38,0), white array<double>"))
    axis = range(len(values))
    centre = fitted.agg(*[(F.sum(F.col("w") * F.col("white")[i]) / n).alias(str(i)) for i in axis]).first()
    spread = [F.sum(F.col("w") * (F.col("white")[i] - centre[i]) * (F.col("white")[j] - centre[j])) / n - int(i == j) for i in axis for j in axis if i <= j]
    error = max(abs(entry) for entry in fitted.agg(*spread).first())
    joined = rows.select(key, "digest").join(fitted.drop("w"), "digest").select(key, "deviation", F.posexplode("white").alias("at", "whitened"))
    share = F.array(*[F.lit(value) for value in explained])[F.col("at")]
    return joined.select(key, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitens all embeddings by their distinct vectors; a deviation beyond 64 bits is null."""
    made = whiten(read_table(spark, data_dir, "embeddings"))
    return made.withColumn("deviation", F.col("deviation").try_cast("long"))


ship_by_value(__name__)
