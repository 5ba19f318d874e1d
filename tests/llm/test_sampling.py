"""Test that per-group samples fill up to the size limit, are deterministic and carry weights."""

from tests.support import collect_tuples
from tillroll.llm.sampling import sample_per_group


def test_sample_reaches_size_limit_despite_many_duplicates(spark):
    df = spark.range(90_000).selectExpr(
        "CASE WHEN id < 30000 THEN 'copied' WHEN id < 89995 THEN 'large' ELSE 'small' END AS lang",
        "IF(id BETWEEN 80 AND 29999, 0, id) AS text",
    )
    sample_df = sample_per_group(df, "lang", "text", 50)
    assert sorted(collect_tuples(sample_df.groupBy("lang", "weight").count())) == [
        ("copied", 30_000 / 50, 50),
        ("large", 59_995 / 50, 50),
        ("small", 1.0, 5),
    ]


def test_sample_is_bounded_weighted_and_independent_of_partitioning(strained):
    df = strained.range(5000).selectExpr(
        "id", "nullif(least(id div 30, 2), 1) AS label"
    )
    samples = [sample_per_group(df.repartition(n), "label", "id", 100) for n in (1, 7)]
    single_partition_rows, multi_partition_rows = (
        sorted(collect_tuples(sample_df)) for sample_df in samples
    )
    assert single_partition_rows == multi_partition_rows
    assert [(label, weight) for label, _, weight in single_partition_rows] == [
        (0, 1.0)
    ] * 30 + [(2, 49.4)] * 100
