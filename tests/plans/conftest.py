"""Shared fixture that writes a small forum dataset to disk."""

import pytest

from plotveil.plans.collect import CollectOptions
from tests.support.forum import write_forum


@pytest.fixture(scope="package")
def options(tmp_path_factory):
    return CollectOptions(*write_forum(tmp_path_factory.mktemp("forum")))
