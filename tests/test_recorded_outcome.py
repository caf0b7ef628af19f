"""Test that the run log and ledgers stay consistent when a pay run fails or crashes at any step."""

from contextlib import contextmanager

import pytest
from tests.data import ExampleDataset, make_ledger_row, write_tables
from tierpay import Calculation, Inputs, Month
from tierpay.run import DEFAULT_RUN
from tierpay.sources.files import Folder, OwnedFolder
from tierpay.sources.tables import PartitionedTable

STALE, FRESH = (1, 1), (110, 20)


class SimulatedCrash(BaseException):
    """A simulated process crash, after which nothing is written to the ledgers or the run log."""


def always_true(*_):
    return True


def is_undo_path(folder):
    return "/undo/" in folder.path


@contextmanager
def fault(step, error):
    """Inject an error at the given step of a job."""
    target, method_name, call_original, should_fail = step
    original_method = getattr(target, method_name)
    original_discard = OwnedFolder.discard

    def raise_crash(*_):
        raise SimulatedCrash

    def inject_fault(*args):
        if not should_fail(*args):
            return original_method(*args)
        if call_original:
            original_method(*args)
        if error is SimulatedCrash:
            patch.setattr(Folder, "write_note", raise_crash)
            patch.setattr(PartitionedTable, "overwrite_partitions", raise_crash)
            # Still release the lease so the test does not have to wait for it to expire.
            patch.setattr(
                OwnedFolder,
                "discard",
                lambda folder: is_undo_path(folder) or original_discard(folder),
            )
        raise error

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, method_name, inject_fault)
        yield


@pytest.fixture(scope="module")
def calculation(spark, tmp_path_factory):
    """Return the example calculation with precomputed ledger rows and one stale row per ledger."""
    tables = vars(ExampleDataset()) | dict.fromkeys(
        ["stored_detail", "stored_recap"], [make_ledger_row()]
    )
    inputs = Inputs(spark, write_tables(tmp_path_factory.mktemp("tables"), tables))
    return Calculation(inputs, DEFAULT_RUN).for_ledgers().keep("detail", "recap")


def test_write_note_rejects_overwrite(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("outcome", "first")
    with pytest.raises(FileExistsError):
        folder.write_note("outcome", "second")
    assert folder.notes() == ["outcome"] and folder.read_note("outcome") == "first"
