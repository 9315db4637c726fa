"""Test column profiling when the cell count exceeds the target task size. Uses synthetic data."""

import re

from forecourt.quality.profiling import column_profile
from tests.helpers import assert_rows_equal, create_dataframe, settings


def test_rare_values_are_repartitioned_before_aggregation(spark, capsys):
    numbers = [0.0, -0.0, float("nan"), None] * 150 + [float(n) for n in range(1, 401)]
    records = [(f"k{n % 900:03}", number, None) for n, number in enumerate(numbers)]
    with settings(spark, {"spark.forecourt.taskRows": "50"}):
        profile = column_profile(
            create_dataframe(spark, "id string, size double, note string", records)
        )
    profile.explain()
    repartition_inputs = re.findall(
        r", 20\), REPARTITION_BY_NUM.*\n(.*)", capsys.readouterr().out
    )
    assert ["Aggregate" in operator for operator in repartition_inputs] == [False] * 3
    assert_rows_equal(
        profile.drop("min_time", "max_time"),
        [
            ("id", 1000, 0, 900, "k000", "k899", None, None),
            ("size", 1000, 300, 401, None, None, 0.0, 400.0),
            ("note", 1000, 1000, 0, None, None, None, None),
        ],
    )
