import json
from pathlib import Path

from regforge.plans.profiling import write_exploration_report


def test_report_scores_the_table_and_writes_all_profiles(spark, work_dir):
    rows = [(k, float(k % 7), None if k % 4 else "x") for k in range(40)] + [(0, 0.0, "x")]
    df = spark.createDataFrame(rows, "id long, amount double, label string")
    record = write_exploration_report(df, work_dir).first().asDict()
    missing = 30 / (41 * 3) * 100
    assert record.pop("missing_data_percentage") == missing
    assert record == {"total_rows": 41, "total_columns": 3, "duplicate_rows": 1, "numerical_columns": 2,
                      "categorical_columns": 1, "quality_score": 40}
    written = [json.loads(line) for path in Path(work_dir).rglob("*.json") for line in path.read_text().splitlines()]
    assert any(r.get("quality_score") == 40 and r["missing_data_percentage"] == missing for r in written)
    assert len([path for path in Path(work_dir).iterdir() if path.is_dir()]) >= 5
