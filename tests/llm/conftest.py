"""Invariants enforced for all corpus operators in every test."""

import pickle

import pytest
from pyspark import SparkContext


@pytest.fixture(autouse=True)
def broadcasts_need_no_copy_of_the_library(monkeypatch):
    """Reject broadcasts that reference the library: local workers can unpickle them, but cluster workers could not."""

    def checked_broadcast(sc, value, original_broadcast=SparkContext.broadcast):
        # Allow bytes: Spark broadcasts large tasks itself, already pickled together with their classes.
        assert isinstance(value, bytes) or b"feedbrief." not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)
