import pytest


@pytest.fixture(autouse=True)
def few_tasks(request):
    """Reduce shuffle partitions, since a few are enough to test partitioning on tiny tables."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("settings_of")({"spark.sql.shuffle.partitions": 3})
