import os

import pytest

from placeframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[4]", shuffle_partitions=4, driver_memory="4g")


@pytest.fixture
def documents(spark):
    """Builds a documents table, with an extra column whose name an operator uses."""
    def build(texts, sources=None, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "en", s, "own") for i, t, s in zip(ids, texts, sources or ["s"] * len(texts))]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, size string")
    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
