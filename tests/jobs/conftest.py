"""Fixtures for a small feed in which a late-arriving row changes a flag on the following date."""

import pytest

from tests.builders import MIDNIGHT, at, raw, make_txn
from tillwatch.functions.times import DAY
from tillwatch.plans.batch import get_flagged_folder
from tillwatch.transactions.cleaning import clean, with_processed_at
from tillwatch.transactions.rules import flag


@pytest.fixture(scope="package")
def early_rows() -> list[dict]:
    """Return ten valid rows and one invalid row.

    Five form a burst spanning midnight, one transaction short of triggering the velocity rule.
    """
    high_value_txn = make_txn(at(-3 * DAY), amount=1_000_001.0)
    burst = [make_txn(at(offset, MIDNIGHT)) for offset in (-20, -10, 0, 10)]
    burst.append(
        make_txn(at(20, MIDNIGHT), transaction_id="end of burst", customer_id="C2")
    )
    unflagged = [
        make_txn(customer_id="C3", amount=600_001.0),
        make_txn(at(DAY), amount=600_001.0),
    ]
    return [
        high_value_txn,
        high_value_txn,
        *burst,
        *unflagged,
        make_txn(None),
        make_txn(channel="kiosk"),
    ]


@pytest.fixture(scope="package")
def late_row() -> dict:
    """Return the row that completes the burst. It occurs before midnight but lands three days later."""
    return make_txn(at(-30, MIDNIGHT), customer_id="C4", landed_at=at(3 * DAY))


@pytest.fixture
def early_feed(spark, early_rows):
    return raw(spark, early_rows)


@pytest.fixture
def feed(spark, early_rows, late_row):
    return raw(spark, [*early_rows, late_row])


@pytest.fixture
def flagged(spark, feed, tmp_path):
    """Clean, flag and write the full feed, and return the output folder."""
    folder = get_flagged_folder(spark, str(tmp_path / "flagged rows"))
    folder.replace(with_processed_at(flag(clean(feed))).drop("landed_at"))
    return folder
