import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with the other columns of the table."""

    def make(rows, sources=None):
        full = [
            (i, t, "en", sources[k] if sources else "web", None if t is None else len(t))
            for k, (i, t) in enumerate(rows)
        ]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long"
        )

    return make
