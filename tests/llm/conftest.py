import pytest

from cutline.llm.joins import MAX_BROADCAST_ROWS_SETTING, ROWS_PER_SALT_SETTING


@pytest.fixture
def no_broadcasts(spark):
    """Treat every table as too large to broadcast."""
    spark.conf.set(MAX_BROADCAST_ROWS_SETTING, "-1")
    yield
    spark.conf.unset(MAX_BROADCAST_ROWS_SETTING)


@pytest.fixture
def tiny_salts(spark):
    """Lower the salting threshold so that even keys with few rows are treated as hot keys."""
    spark.conf.set(ROWS_PER_SALT_SETTING, "2")
    yield
    spark.conf.unset(ROWS_PER_SALT_SETTING)
