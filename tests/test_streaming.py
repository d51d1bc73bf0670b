from dataclasses import replace
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from saltveil import Policy, TableSpec
from saltveil.model.shop import CUSTOMER_FEED, ORDER_INBOX
from saltveil.sources.extracts import extract_path
from saltveil.streaming import curation, monitors
from saltveil.streaming.runner import StreamSourceConfig
from tests.datasets import customer_change, order_record, sha256, write_rows
from tests.support import assert_rows_equal

# A login feed with synthetic email addresses.
LOGINS_SPEC = TableSpec(
    name="logins",
    columns={"login_id": "bigint", "user_id": "bigint", "email": "string"},
    key=("login_id",),
    nullable=("user_id", "email"),
)
LOGIN_POLICY = Policy(keep=["login_id"], hash=["email"], entity="user_id")


@pytest.fixture
def arrivals(tmp_path):
    return StreamSourceConfig(
        str(tmp_path / "arrivals"), str(tmp_path / "progress"), files_per_batch=1
    )


@pytest.fixture
def deliver(spark, arrivals):
    file_counter = count()

    def write_next_file(spec, *rows):
        staging_path = Path(extract_path(arrivals.folder, spec), "_unfinished")
        write_rows(staging_path, spec, rows)
        staging_path.rename(staging_path.with_name(f"{next(file_counter)}.parquet"))

    return write_next_file


def simulate_crash_before_commit(source_config):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
    commits_dir = Path(source_config.progress, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_entity_salt_is_stable_across_batches_restarts_and_replays(
    deployment, arrivals, deliver
):
    def run_curation():
        curation.start_curation(
            deployment, arrivals, LOGINS_SPEC, LOGIN_POLICY
        ).awaitTermination()

    deliver(
        LOGINS_SPEC, (1, 7, "a@x.test"), (1, 7, "a@x.test"), (2, None, "guest@x.test")
    )
    run_curation()
    initial_salt = deployment.salts("user_id").read().first()["salt"]
    simulate_crash_before_commit(arrivals)
    deliver(LOGINS_SPEC, (3, 7, "a@x.test"), (4, 8, None))
    run_curation()

    digest = sha256("a@x.test" + initial_salt)
    assert_rows_equal(
        deployment.curated.read("logins"),
        [(1, digest), (1, digest), (3, digest), (4, None)],
    )
    assert deployment.salts("user_id").read().count() == 2


def test_long_running_stream_compacts_small_files(
    deployment, arrivals, deliver, monkeypatch
):
    monkeypatch.setattr("saltveil.streaming.runner.BATCHES_PER_COMPACTION", 3)
    for login_id in range(4):
        deliver(LOGINS_SPEC, (login_id, 7, "a@x.test"))
    curation.start_curation(
        deployment, arrivals, LOGINS_SPEC, Policy(keep=["login_id"])
    ).awaitTermination()
    logins_df = deployment.curated.read("logins")
    assert_rows_equal(logins_df, [(0,), (1,), (2,), (3,)])
    assert len(logins_df.inputFiles()) == 2


def test_stream_fails_when_later_file_is_missing_nullable_column(
    zone, arrivals, deliver
):
    deliver(ORDER_INBOX, order_record(1, 1))
    query = monitors.start_intake_monitor(zone, replace(arrivals, every="1 second"))
    query.processAllAvailable()
    renamed_columns = {
        column.replace("notes", "remarks"): dtype
        for column, dtype in ORDER_INBOX.columns.items()
    }
    deliver(replace(ORDER_INBOX, columns=renamed_columns), order_record(2, 2))
    with pytest.raises(StreamingQueryException, match="lacks the columns: notes"):
        query.awaitTermination(60)
    assert zone.read(monitors.COUNTED_RECORDS).count() == 1


def test_late_change_does_not_restore_deleted_customer(deployment, arrivals, deliver):
    for changes in (
        [
            customer_change(5, "delete", 1),
            customer_change(6, "insert", 2, "new@x.test"),
        ],
        [
            customer_change(4, "update", 1, "late@x.test"),
            customer_change(3, "delete", 2),
        ],
    ):
        deliver(CUSTOMER_FEED, *changes)
        curation.start_customer_changes(deployment, arrivals).awaitTermination()
    ((customer_id, salt),) = deployment.salts().read().collect()
    customers_df = deployment.curated.read("customers").select(
        "customer_id", "email_hash"
    )
    assert_rows_equal(customers_df, [(customer_id, sha256("new@x.test" + salt))])


def test_record_arriving_years_late_updates_counts_for_its_event_date(
    zone, arrivals, deliver
):
    old_event_time = datetime(2020, 1, 1, 23, 59, 59)
    deliver(
        ORDER_INBOX, order_record(1, 10, sent_at=old_event_time), order_record(2, 11)
    )
    query = monitors.start_intake_monitor(
        zone, replace(arrivals, every="200 milliseconds")
    )
    query.processAllAvailable()
    query.stop()

    invalid_record = order_record(
        3, None, sent_at=old_event_time, order_date="never", status="Pending"
    )
    deliver(ORDER_INBOX, order_record(1, 10, sent_at=old_event_time), invalid_record)
    monitors.start_intake_monitor(zone, arrivals).awaitTermination()
    assert_rows_equal(
        zone.read(monitors.DAILY_INTAKE),
        [(date(2020, 1, 1), 2, 1, 1, 1), (date(2026, 1, 1), 1, 0, 0, 0)],
    )
