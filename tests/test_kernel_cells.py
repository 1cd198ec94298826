"""Tests that the exact kernel SVM keeps rows with high kernel similarity in the same cell."""

from tabulab.models.sparse_kernel import fit_sparse_kernel_svm
from tabulab.models.training import WeightedExamples


def test_clusters_slightly_over_cell_size_converge_in_few_sweeps(spark, caplog):
    # Three well-separated clusters of 240 points. Each point represents hundreds of rows of both labels.
    df = spark.range(3 * 240 * 2).selectExpr(
        "id div 480 * 1000 AS a",
        "id div 2 % 16 AS b",
        "id div 32 % 15 AS c",
        "id % 2 AS y",
        "100 + pmod(hash(id), 400) AS copies",
    )
    examples = WeightedExamples.of(df, "abc", "y", "copies")
    model = fit_sparse_kernel_svm(examples, gamma=0.5, cell_rows=200, max_sweeps=6)
    assert [
        row["count"] for row in model.bumps.points.groupBy("page").count().collect()
    ] == [240] * 3
    assert "still" not in caplog.text
