from __future__ import annotations

import pytest

from opsloom.sinks.folder import Folder
from opsloom.sinks.table import Warehouse
from opsloom.sources.landing import SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    SimulatedJobFailure,
    append_landed_rows,
    create_local_session,
    get_sample_dir,
)


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def sample_tables():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_landed_rows(folder, name, [])
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_before(monkeypatch):
    """`stop_before(text)` fails a job once, just before it publishes a path containing `text`."""
    original_move, failure_points = Folder.move, []

    def move_or_fail(folder, source, target):
        if failure_points and failure_points[-1] in folder.path(target):
            raise SimulatedJobFailure(failure_points.pop())
        original_move(folder, source, target)

    monkeypatch.setattr(Folder, "move", move_or_fail)
    return failure_points.append
