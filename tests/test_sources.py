"""Reading, validating and merging the raw inputs."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkrec.sources import legacy_export
from sparkrec.sources.current_table import CurrentRatingsTable
from sparkrec.sources.rating_log import classify_events, current_ratings, rating_history
from sparkrec.sources.tables import MOVIE_RATINGS

# Made-up export lines covering the malformed shapes the parser must reject.
LINES = [
    (1, "1::10::3::978300760"),
    (2, "  2::20::4.5::978300761\r"),
    (3, ""),
    (4, "3::30::2"),
    (5, "4::40::2::978300762::978300762"),
    (6, "5,50,1,978300763"),
    (7, "6::60::NaN::978300764"),
    (8, "7::70::four::978300765"),
    (9, "8::99999999999999999999::5::978300766"),
    (10, "9 :: 90 :: 1 :: 978300767"),
    (11, "+10::-100::3.0::978300768"),
    (12, "11::110::.5::978300769"),
    (13, "12::120::5.::978300770"),
    (14, "1::10::3::978300760"),
    (15, "\t13::130::2::978300771\t"),
]
VALID = {1: (1, 10, 3.0, 978300760), 2: (2, 20, 4.5, 978300761), 10: (9, 90, 1.0, 978300767),
         11: (10, -100, 3.0, 978300768), 14: (1, 10, 3.0, 978300760), 15: (13, 130, 2.0, 978300771)}


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "line_no bigint, raw_line string")


def test_parse_keeps_valid_lines_and_repeats(lines):
    rows = {r.line_no: (r.user_id, r.movie_id, r.rating, r.ts) for r in legacy_export.parsed_ratings(lines).collect()}
    assert rows == VALID


def test_every_other_line_is_quarantined(lines):
    bad = {r.line_no for r in legacy_export.quarantined_lines(lines).collect()}
    assert bad == {n for n, _ in LINES} - set(VALID)


def test_csv_round_trip(spark, lines):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    parsed = legacy_export.parsed_ratings(lines)
    legacy_export.write_ratings_csv(parsed, folder)
    parts = [f for f in os.listdir(folder) if f.endswith(".csv")]
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "user_id,movie_id,rating,ts"
    back = sorted(tuple(r) for r in legacy_export.read_ratings_csv(spark, folder).collect())
    assert back == sorted(tuple(r) for r in parsed.drop("line_no").collect())


T0 = datetime.datetime(2020, 1, 1)


def _log(spark, rows):
    return spark.createDataFrame(rows, MOVIE_RATINGS)


def _event(user, movie, rating, ts, late=0):
    return (user, movie, rating, ts, T0 + datetime.timedelta(seconds=ts + late))


# A made-up log with invalid values, exact repeats, re-ratings, a late older
# event and a newer invalid one.
EVENTS = [
    _event(1, 10, 4.0, 100), _event(1, 10, 4.0, 100), _event(1, 10, 2.5, 200),
    _event(1, 10, 5.0, 150, late=10_000), _event(1, 10, None, 300), _event(1, 10, float("nan"), 400),
    _event(2, 10, 0.0, 100), _event(2, 10, 5.5, 110), _event(2, 20, 3.0, 100),
    _event(3, 30, 1.0, 100), _event(3, 30, 2.0, 100), _event(2**40, 30, 0.5, 50),
]


def test_quarantine_law(spark):
    log = _log(spark, EVENTS)
    tagged = classify_events(log)
    reasons = sorted(r.reason for r in tagged.where("reason is not null").collect())
    assert reasons == ["nan", "null", "out_of_range", "out_of_range"]
    history = rating_history(log).collect()
    valid_inputs = [r for r in tagged.where("reason is null").drop("reason").collect()]
    assert {tuple(r) for r in valid_inputs} == {tuple(r) for r in history}
    assert len(history) == len({tuple(r) for r in history})


def test_current_rating_rules(spark):
    cur = {(r.user_id, r.movie_id): (r.rating, r.ts, r.n_events) for r in current_ratings(_log(spark, EVENTS)).collect()}
    assert cur[(1, 10)] == (2.5, 200, 3)        # newest valid wins; repeats count once; invalid ignored
    assert cur[(3, 30)] == (2.0, 100, 2)        # equal ts and arrival: the higher rating
    assert (2, 10) not in cur                   # only invalid events
    assert cur[(2**40, 30)] == (0.5, 50, 1)     # ids beyond 32 bits


def test_upsert_is_idempotent_and_order_free(spark):
    log = _log(spark, EVENTS)
    want = sorted(tuple(r) for r in current_ratings(log).collect())
    first, second = log.limit(6), log.subtract(log.limit(6))
    for batches in ([log], [second, first], [first, second, first, log]):
        table = CurrentRatingsTable(spark, tempfile.mkdtemp(prefix="cur-"))
        for version, batch in enumerate(batches):
            table.upsert(batch, version)
        got = sorted(tuple(r) for r in table.current().select("user_id", "movie_id", "rating", "ts", "n_events").collect())
        assert got == want


def test_replaying_a_version_changes_nothing(spark):
    log = _log(spark, EVENTS)
    table = CurrentRatingsTable(spark, tempfile.mkdtemp(prefix="cur-"))
    table.upsert(log, 0)
    before = sorted(tuple(r) for r in table.current().collect())
    table.upsert(log, 0)
    assert sorted(tuple(r) for r in table.current().collect()) == before
    assert table.current().where(F.col("n_events") > 3).count() == 0
