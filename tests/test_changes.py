"""The feed of composition changes against a plain-Python reading of everything that landed."""

import datetime as dt
import random

import pytest

from carteira.schemas import HISTORY_SCHEMA
from carteira.streaming.changes import publish_changes, read_changes

START = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def rows_df(spark, rows):
    """rows: (index_code, day, ticker, quantity, hour of landing), made up for the test."""
    filled = [(index, dt.date(2025, 3, day), ticker, None, None, quantity, None, None, None, None, None, "made up",
               START + dt.timedelta(hours=hour)) for index, day, ticker, quantity, hour in rows]
    return spark.createDataFrame(filled, HISTORY_SCHEMA)


def expected_changes(rows):
    found = set()
    for index in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == index]
        landed = {day: min(r[4] for r in own if r[1] == day) for day in {r[1] for r in own}}
        before = {}
        for day in sorted(d for d in landed if all(landed[d] < landed[n] for n in landed if n > d)):
            now = {}
            for _, at, ticker, quantity, _ in own:
                if at == day:
                    now[ticker] = max((q for q in (now.get(ticker), quantity) if q is not None), default=None)
            for ticker in now.keys() | before.keys():
                event = ("entered" if ticker not in before else "left" if ticker not in now
                         else "changed" if now[ticker] != before[ticker] else None)
                if event:
                    found.add((index, dt.date(2025, 3, day), ticker, event, before.get(ticker), now.get(ticker)))
            before = now
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_rows_gives_the_same_events(spark, tmp_path, seed):
    chance = random.Random(seed)
    # Late, simultaneous and repeated snapshots, split over batches in any order; null quantities.
    landing_hour = {(index, day): 3 * day + chance.choice([0, 0, 1, 3, 9]) for index in "AB" for day in range(1, 8)}
    rows = [(index, day, f"T{chance.randrange(5)}", chance.choice([None, 1, 2]), hour + chance.choice([0, 0, 4]))
            for (index, day), hour in landing_hour.items() for _ in range(5)]
    rows += rows[:6]
    chance.shuffle(rows)
    feed = str(tmp_path / "feed")
    for part in (rows[:30], rows[30:34], rows[34:]):
        rows_df(spark, part).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        publish_changes(spark, str(tmp_path / "landing"), str(tmp_path / "checkpoint"), feed).awaitTermination()
    # A restart without new files adds nothing.
    publish_changes(spark, str(tmp_path / "landing"), str(tmp_path / "checkpoint"), feed).awaitTermination()
    found = [tuple(r) for r in read_changes(spark, feed).collect()]
    assert set(found) == expected_changes(rows) and len(found) == len(set(found))
