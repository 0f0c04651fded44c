import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts; IDs count from 0."""
    def build(texts, first=0):
        return spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return build
