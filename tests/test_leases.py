"""Test that leases serialize concurrent runs and expire when their holder is killed."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from runledger.plans.audit_loader import scan_and_audit
from runledger.sources import leases, tables
from runledger.sources.leases import LeaseTimeoutError, LeaseLostError, exclusive
from runledger.sources.storage import Table
from tests.support.builders import new_name, write_config, write_log


@pytest.fixture
def is_free(spark):
    """Yield a function that checks whether another run can acquire the leases without waiting."""

    def try_acquire(*locations):
        try:
            with exclusive(spark, *locations):
                return True
        except LeaseTimeoutError:
            return False

    spark.conf.set(leases.WAIT_SETTING, "0")
    with ThreadPoolExecutor(1) as executor:
        yield lambda *locations: executor.submit(try_acquire, *locations).result()
    spark.conf.unset(leases.WAIT_SETTING)


def test_leases_are_mutually_exclusive(spark, tmp_path):
    holders, holder_counts = [], []

    def hold_leases(run_id):
        locations = [f"{tmp_path}/state", f"{tmp_path}/table"]
        with exclusive(spark, *locations[:: 1 if run_id % 2 else -1]):
            holders.append(run_id)
            time.sleep(0.05)
            holder_counts.append(len(holders))
            holders.remove(run_id)

    with ThreadPoolExecutor(4) as executor:
        list(executor.map(hold_leases, range(8)))
    assert holder_counts == [1] * 8
    assert not any(path.is_file() for path in tmp_path.rglob("*"))


def test_equivalent_locations_share_a_lease(spark, tmp_path, is_free):
    table = new_name("audit")
    with exclusive(spark, table, f"{tmp_path}/state"):
        with exclusive(spark, table):
            assert not is_free(Table(f"default.`{table.upper()}`"))
        assert not is_free(table) and not is_free(
            f"file://{tmp_path}/state/", f"{tmp_path}/other"
        )
        assert is_free(f"{tmp_path}/other")
    assert is_free(table, f"{tmp_path}/state")


def test_lease_of_killed_run_expires(tmp_path, is_free):
    write_log(tmp_path, "_leases/state/killed-run", "")
    assert is_free(f"{tmp_path}/state")
    os.utime(tmp_path / "_leases/state/killed-run")
    assert not is_free(f"{tmp_path}/state")


def test_lease_is_renewed_and_writes_fail_once_it_is_lost(
    spark, tmp_path, monkeypatch, is_free
):
    monkeypatch.setattr(leases, "LEASE_SECONDS", 4)
    with exclusive(spark, f"{tmp_path}/table"):
        time.sleep(5)
        assert not is_free(f"{tmp_path}/table")
        leases.ensure_leases_held()

        monkeypatch.setattr(leases, "LEASE_SECONDS", 1e-9)
        with pytest.raises(LeaseLostError):
            tables.append(
                spark.range(1), f"{tmp_path}/table", tables.TableLayout("id long")
            )


def test_concurrent_runs_write_no_duplicates(spark, tmp_path):
    for name in "abc":
        write_log(tmp_path, f"logs/{name}.log", "error\nerror")
    system = {
        "system_type": "A",
        "key_words": "error",
        "log_file_path": f"{tmp_path}/logs",
    }
    config = write_config(tmp_path / "config.json", [system])
    state, results, audit = (
        f"{tmp_path}/{name}" for name in ("state", "results", "audit")
    )

    with ThreadPoolExecutor(2) as executor:
        list(
            executor.map(
                lambda _: scan_and_audit(spark, config, state, results, audit), range(2)
            )
        )
    assert (spark.read.parquet(results).count(), spark.read.parquet(audit).count()) == (
        6,
        3,
    )
