import pytest
from pyspark.sql.functions import spark_partition_id

from cutline.llm import joins
from cutline.llm.joins import look_up, salted_join
from tests.llm.corpora import to_sorted_tuples

ADAPTIVE = "spark.sql.adaptive.enabled"


@pytest.fixture(scope="module")
def rows(spark):
    keys = [0] * 400 + [1, 2, 3, None] * 5 + [4, 5]
    return spark.createDataFrame([*enumerate(keys), (0, 0)], "id long, key long")


@pytest.fixture(scope="module")
def table(spark):
    values = [(0, "a"), (1, "b"), (2, None), (4, "c"), (9, "d"), (None, "e")]
    return spark.createDataFrame(values, "key long, value string")


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set(ADAPTIVE, "false")
    yield
    spark.conf.unset(ADAPTIVE)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("n_salted", [1, 100])
def test_salted_join_matches_unsalted_join(
    rows, table, how, n_salted, tiny_salts, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", n_salted)
    salted_df = salted_join(rows, table, "key", how)
    unsalted_df = rows.join(table, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert to_sorted_tuples(salted_df.collect()) == to_sorted_tuples(
        unsalted_df.collect()
    )


def test_hot_key_is_spread_across_partitions(
    rows, table, no_broadcasts, tiny_salts, fixed_partitions
):
    partition_counts_df = (
        look_up(rows, table, "key").groupBy(spark_partition_id()).count()
    )
    assert (
        max(partition["count"] for partition in partition_counts_df.collect())
        < rows.count() / 2
    )


def test_empty_join_inputs(rows, table, tiny_salts):
    assert salted_join(rows.limit(0), table, "key").isEmpty()
    assert salted_join(rows, table.limit(0), "key", "left").count() == rows.count()
