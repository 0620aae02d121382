"""Written report files: one header line, empty labels kept apart from missing ones."""

from __future__ import annotations

from pathlib import Path

from catraca.plans import runs


def written(folder: str) -> str:
    (part,) = Path(folder).glob("part-*.csv")
    return part.read_text("utf-8")


def test_report_keeps_labels(spark, scratch_dir):
    rows = [("", 1.0), (None, 2.0), (' a,"b" ', 3.0), ("ônibus", 4.0)]
    report = spark.createDataFrame(rows, "modal string, total_validacoes double").repartition(3)
    for _ in range(2):
        got = runs.csv_report_sink(report, f"{scratch_dir}/report").collect()
        assert sorted(map(tuple, got), key=lambda x: x[1]) == rows
    assert written(f"{scratch_dir}/report").count("modal,total_validacoes") == 1


def test_metrics_header(spark, scratch_dir):
    metrics = spark.createDataFrame([("valor", 1.5, 0.25, None, 2.0, 7)], "variavel_x string, coef_angular double, intercepto double, r2_teste double, mae_teste double, n_observacoes int")
    got = {r.metric: r.value for r in runs.metrics_sink(metrics, f"{scratch_dir}/metrics").collect()}
    assert written(f"{scratch_dir}/metrics").splitlines()[0] == ",0"
    assert got == {"variavel_x": "valor", "coef_angular": "1.5", "intercepto": "0.25", "r2_teste": None, "mae_teste": "2.0", "n_observacoes": "7"}
