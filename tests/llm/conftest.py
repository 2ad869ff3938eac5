import pytest

from tests.building import settings


@pytest.fixture(scope="module")
def spark(spark):
    """Use three shuffle partitions to launch far fewer Python tasks while still spreading documents across blocks."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark
