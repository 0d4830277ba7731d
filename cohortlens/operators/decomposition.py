"""Gene variance, dense sample-by-gene matrices, standardisation and PCA.

The samples-by-genes matrix is never built at full width. Cells stay long
(one row per observed sample and gene); a gene's statistics over the
zero-filled matrix follow from its observed cells and the sample count n:
with m observed cells of mean mu and population variance v, the sum of
squared deviations over all n cells is ``m*v + m*(n-m)/n * mu**2``. Only the
selected genes (a top-k list, k bounded) are densified, one array per sample.

Principal components come from Spark ML's ``PCA``: the k x k covariance is
summed on the executors and only it (bounded by k) is decomposed on the
driver. Each component's sign makes its largest-magnitude loading positive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import ln1p
from cohortlens.operators.ranking import column_order, ordered_positions, score_order, top_k

PCA_GENES = 500
EXPLORATORY_TOP = 20


def cell_means(rows: DataFrame, value: str) -> DataFrame:
    """Mean of the non-null values of each (sample, gene); null when it has none."""
    return rows.groupBy("sample_id", "gene_id").agg(F.avg(value).alias("value"))


def log_cells(logged: DataFrame) -> DataFrame:
    """Matrix cells on log2 values: the mean log2 value of each sample and gene."""
    return cell_means(logged, "log2_expression")


def exploratory_cells(cohort: DataFrame) -> DataFrame:
    """Matrix cells on raw values: ln(1 + mean raw value) of each sample and gene."""
    rows = cohort.filter(F.col("sample_id").isNotNull() & F.col("gene_id").isNotNull())
    return cell_means(rows, "expression").withColumn("value", ln1p("value"))


def sample_count(rows: DataFrame) -> int:
    """Number of distinct samples, the row count of the zero-filled matrix."""
    return rows.select("sample_id").distinct().count()


def zero_filled_stats(cells: DataFrame, n: int) -> DataFrame:
    """Per gene over the n-row zero-filled matrix: mean, population and sample variance."""
    per_gene = cells.groupBy("gene_id").agg(
        F.count("value").alias("m"), F.avg("value").alias("mu"), F.var_pop("value").alias("v")
    )
    m = F.col("m").cast("double")
    nn = F.lit(float(n))
    ss = F.when(F.col("m") == 0, F.lit(0.0)).otherwise(m * F.col("v") + m * (nn - m) / nn * F.col("mu") * F.col("mu"))
    mean = F.when(F.col("m") == 0, F.lit(0.0)).otherwise(m * F.col("mu") / nn)
    return per_gene.select(
        "gene_id",
        F.col("m").cast("bigint").alias("observed_samples"),
        mean.alias("mean"),
        (ss / nn).alias("var_pop"),
        (F.when(nn >= 2, ss / (nn - 1))).alias("variance"),
    )


def gene_variance(cells: DataFrame, n: int) -> DataFrame:
    """Sample variance of each gene over n samples, samples without a value counting 0.

    Null for a gene with an infinite cell, which has no variance.
    """
    variance = F.when(~F.isnan("variance"), F.col("variance")).alias("variance")
    return zero_filled_stats(cells, n).select("gene_id", variance, "observed_samples")


def top_variable_genes(variances: DataFrame, k: int = PCA_GENES) -> DataFrame:
    """The k genes of largest variance (rounded to nine places), ties by gene id."""
    return top_k(variances.filter(F.col("variance").isNotNull()).select("gene_id", "variance"),
                 score_order("variance", "gene_id"), k)


def _selected(genes: DataFrame) -> list[str]:
    """The selected gene ids in id order (a top-k list: k bounds what is collected)."""
    return sorted(r["gene_id"] for r in genes.select("gene_id").collect())


def sample_vectors(cells: DataFrame, samples: DataFrame, genes: list[str]) -> DataFrame:
    """One array per sample holding its cells for ``genes`` in that order, absent cells 0.

    ``samples`` lists the matrix rows; samples without any selected gene get zeros.
    A sample's cells are sorted by position and the gaps between them filled.
    """
    chosen = F.broadcast(cells.sparkSession.createDataFrame(list(enumerate(genes)), "pos int, gene_id string"))
    picked = (
        cells.filter(F.col("value").isNotNull())
        .join(chosen, "gene_id")
        .groupBy("sample_id")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("_cells"))
    )

    def zeros(n: Column) -> Column:
        return F.array_repeat(F.lit(0.0), n)

    following = F.concat(F.slice("_cells.pos", 2, len(genes)), F.array(F.lit(len(genes))))
    filled = F.zip_with("_cells", following, lambda c, after: F.concat(F.array(c["value"]), zeros(after - c["pos"] - 1)))
    values = F.concat(zeros(F.col("_cells")[0]["pos"]), F.flatten(filled))
    return samples.join(picked, "sample_id", "left").select(
        "*", F.coalesce(values, zeros(F.lit(len(genes)))).alias("values")
    ).drop("_cells")


def grid_cells(vectors: DataFrame, genes: list[str], value_name: str = "value") -> DataFrame:
    """Long cells of a dense matrix with ``col_pos`` = 1.. in gene order."""
    names = F.array(*[F.lit(g) for g in genes])
    return vectors.select(
        "*", F.posexplode(F.arrays_zip(names.alias("gene_id"), F.col("values").alias("v"))).alias("_p", "_c")
    ).select(
        *[c for c in vectors.columns if c != "values"],
        F.col("_c.gene_id").alias("gene_id"),
        F.col("_c.v").alias(value_name),
        (F.col("_p") + 1).cast("bigint").alias("col_pos"),
    )


def pivot_matrix(cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Dense samples-by-genes cells of mean values for the selected genes, zeros filled."""
    gene_ids = _selected(genes)
    samples = cells.select("sample_id").distinct()
    vectors = sample_vectors(cells, samples, gene_ids)
    positioned = ordered_positions(vectors, column_order("sample_id"), "row_pos")
    return grid_cells(positioned, gene_ids).select("sample_id", "gene_id", "value", "row_pos", "col_pos")


def heatmap_matrix(cells: DataFrame, labels: DataFrame, top: DataFrame) -> DataFrame:
    """Unscaled cells of the top genes for every cohort sample; rows by label, columns by id."""
    gene_ids = _selected(top)
    vectors = sample_vectors(cells, labels.select("sample_id", "response_label"), gene_ids)
    positioned = ordered_positions(vectors, column_order("response_label", "sample_id"), "row_pos")
    return grid_cells(positioned, gene_ids).select(
        "sample_id", "response_label", "gene_id", "value", "row_pos", "col_pos"
    )


def wide_matrix(cells: DataFrame, row_cols: list[str], genes: list[str]) -> DataFrame:
    """One row per sample and one column per gene (for reports of a bounded gene list)."""
    return cells.groupBy(*row_cols).pivot("gene_id", genes).agg(F.first("value"))


@dataclass
class StandardizedMatrix:
    """Standardised rows (``sample_id``, ``z`` array in ``genes`` order) and its genes."""

    rows: DataFrame
    genes: list[str]
    n_samples: int


def standardized_matrix(cells: DataFrame, samples: DataFrame, genes: DataFrame, n: int) -> StandardizedMatrix:
    """Z-scores of the selected genes over the zero-filled matrix (population deviation).

    A constant gene gets z = 0 everywhere.
    """
    gene_ids = _selected(genes)
    chosen = F.broadcast(cells.sparkSession.createDataFrame([(g,) for g in gene_ids], "gene_id string"))
    stats = {
        r["gene_id"]: (r["mean"], r["var_pop"])
        for r in zero_filled_stats(cells.join(chosen, "gene_id", "left_semi"), n)
        .select("gene_id", "mean", "var_pop")
        .collect()
    }
    means = [float(stats.get(g, (0.0, 0.0))[0]) for g in gene_ids]
    sds = [float(np.sqrt(max(stats.get(g, (0.0, 0.0))[1], 0.0))) for g in gene_ids]
    vectors = sample_vectors(cells, samples, gene_ids).persist(StorageLevel.MEMORY_AND_DISK)
    mean_arr = F.array(*[F.lit(x) for x in means])
    sd_arr = F.array(*[F.lit(x) for x in sds])
    z = F.zip_with(
        F.arrays_zip(F.col("values").alias("v"), mean_arr.alias("m")),
        sd_arr,
        lambda vm, sd: F.when(sd == 0, F.lit(0.0)).otherwise((vm["v"] - vm["m"]) / sd),
    )
    return StandardizedMatrix(vectors.select("sample_id", z.alias("z")), gene_ids, n)


def standardize(matrix: StandardizedMatrix) -> DataFrame:
    """Long z cells: one row per sample and selected gene."""
    return grid_cells(matrix.rows.withColumnRenamed("z", "values"), matrix.genes, "z").select("sample_id", "gene_id", "z")


@dataclass
class PcaResult:
    scores: DataFrame
    explained: list[float]


def principal_components(matrix: StandardizedMatrix, components: int = 2) -> PcaResult | None:
    """Sample scores on the leading components; None with fewer than two samples or genes."""
    k = len(matrix.genes)
    if matrix.n_samples < 2 or k < 2:
        return None
    c = min(components, k)
    features = matrix.rows.select("sample_id", array_to_vector("z").alias("features"))
    model = PCA(k=c, inputCol="features", outputCol="scores").fit(features)
    loadings = model.pc.toArray()
    signs = []
    for j in range(c):
        col = loadings[:, j]
        lead = int(np.argmax(np.abs(col)))
        signs.append(-1.0 if col[lead] < 0 else 1.0)
    explained = [float(x) for x in model.explainedVariance.toArray()]
    sign_arr = F.array(*[F.lit(s) for s in signs])
    scores = model.transform(features).select(
        "sample_id", F.zip_with(vector_to_array("scores"), sign_arr, lambda a, s: a * s).alias("scores")
    )
    return PcaResult(scores, explained)


def total_variance(matrix: StandardizedMatrix) -> float:
    """Sum of squared z entries (the trace of X'X)."""
    row = matrix.rows.select(F.aggregate("z", F.lit(0.0), lambda acc, x: acc + x * x).alias("s")).agg(
        F.sum("s").alias("t")
    ).first()
    return float(row["t"] or 0.0)


def pca_scores(matrix: StandardizedMatrix, components: int = 2) -> DataFrame:
    """Long scores: one row per sample and component."""
    result = principal_components(matrix, components)
    spark = matrix.rows.sparkSession
    if result is None:
        return spark.createDataFrame([], "sample_id string, component bigint, score double")
    return result.scores.select(
        "sample_id", F.posexplode("scores").alias("_j", "score")
    ).select("sample_id", (F.col("_j") + 1).cast("bigint").alias("component"), "score")


def pca_explained_variance(matrix: StandardizedMatrix, components: int = 2) -> DataFrame:
    """Share of the total variance carried by each leading component."""
    spark = matrix.rows.sparkSession
    empty = spark.createDataFrame([], "component bigint, explained_variance_ratio double")
    if total_variance(matrix) == 0.0:
        return empty
    result = principal_components(matrix, components)
    if result is None:
        return empty
    return spark.createDataFrame(
        [(j + 1, r) for j, r in enumerate(result.explained)], "component bigint, explained_variance_ratio double"
    )


def pca_coordinates(matrix: StandardizedMatrix, labels: DataFrame) -> DataFrame:
    """PC1 and PC2 of every matrix sample with its response label."""
    result = principal_components(matrix, 2)
    spark = matrix.rows.sparkSession
    if result is None:
        return spark.createDataFrame([], "sample_id string, response_label string, PC1 double, PC2 double")
    return result.scores.join(labels.select("sample_id", "response_label"), "sample_id", "left").select(
        "sample_id", "response_label", F.col("scores")[0].alias("PC1"), F.col("scores")[1].alias("PC2")
    )
