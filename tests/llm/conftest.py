import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a small table of documents from texts, with nulls and an extra column of a clashing name."""

    def build(texts, sources=None):
        rows = [(i, t, None if sources is None else sources[i], "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, source string, removed string")

    return build
