"""A dataset that follows its landing tree: only changed files are read, and their rows are replaced."""

import os

import pytest
from quoteflow.sources.ledger import LedgeredQuotes

HEADER = "Date,Cryptomonnaie,PrixOuverture,PrixCloture,Volume\n"


@pytest.fixture
def tree(scratch):
    def write(path, *lines, later=0):
        full = f"{scratch}/land/{path}"
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w") as file:
            file.write(HEADER + "\n".join(lines))
        os.utime(full, (1_700_000_000 + later,) * 2)

    return f"{scratch}/land", write


def test_a_failed_run_changes_nothing(spark, scratch, tree, monkeypatch):
    root, write = tree
    dataset = LedgeredQuotes(f"{scratch}/quotes")
    write("one.csv", "2025-01-01,A,1,2,3")
    dataset.refresh(spark, root)
    before = dataset.read(spark).collect()
    write("one.csv", "2025-01-01,A,1,7,3", later=5)

    def killed(*_):
        raise RuntimeError("killed")

    with monkeypatch.context() as patched:
        patched.setattr(dataset.ledger, "write", killed)
        with pytest.raises(RuntimeError, match="killed"):
            dataset.refresh(spark, root)
    assert dataset.read(spark).collect() == before
    assert dataset.refresh(spark, root) == 1 and [r["PrixCloture"] for r in dataset.read(spark).collect()] == [7.0]
