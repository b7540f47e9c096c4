"""Reading and publishing the three logs."""

import math

from tests.helpers import log_df
from volatica.operators import changelog, moments
from volatica.session import new_run_dir
from volatica.sources import logs
from volatica.sources.log_sink import read_written_log, write_log_batch


def test_tick_payloads(spark):
    # Prices and deliberately corrupted texts, made up for the test.
    values = ["22847.18", "1.0E-5", "-2", "NaN", "Infinity", "-Infinity", "nan", "inf", "+3.1", " 12.5 ", "-0.0", "1e3",
              "abc", "1,5", "", "   ", None, "$12.50", "１２.５", "n/a", "--3", "12.5.3", "1.", ".5"]
    log = log_df(spark, [(i, "A", v) for i, v in enumerate(values)] + [(99, None, "1.0")])
    good = {r["seq"]: r["price"] for r in logs.tick_records(log, "drop").collect()}
    assert good[0] == 22847.18 and good[1] == 1e-5 and good[2] == -2.0
    assert math.isnan(good[3]) and math.isnan(good[6])
    assert good[4] == good[7] == float("inf") and good[5] == float("-inf")
    assert good[8] == 3.1 and good[9] == 12.5 and good[11] == 1000.0
    assert good[10] == 0.0 and math.copysign(1, good[10]) < 0
    assert sorted(good) == list(range(12))
    bad = {r["seq"]: r["reason"] for r in logs.tick_quarantine(log).collect()}
    assert bad == {**{i: "bad_price" for i in range(12, len(values))}, 99: "null_key"}


# Moments payloads, well-formed and deliberately corrupted, made up for the test.
MOMENTS = [
    ('{"count":2,"sum":3.0,"sumOfSquares":5.0}', (2, 3.0, 5.0)),
    ('{ "sumOfSquares": 5, "count": 2, "sum": 3, "note": "x" }', (2, 3.0, 5.0)),
    ('{"count":1,"sum":2}', None),
    ("{bad", None),
    ('{"count":0,"sum":0,"sumOfSquares":0}', None),
    ('{"count":-1,"sum":1.0,"sumOfSquares":1.0}', None),
    ('{"count":"2","sum":3.0,"sumOfSquares":5.0}', None),
    ('{"count":2,"sum":"-Infinity","sumOfSquares":"Infinity"}', (2, float("-inf"), float("inf"))),
    ('{"count":2,"sum":"nan","sumOfSquares":5.0}', None),
    ('{"count":2,"sum":" NaN","sumOfSquares":5.0}', None),
    ('{"count":2,"sum":"+Infinity","sumOfSquares":5.0}', None),
    ('{"count":2,"sum":NaN,"sumOfSquares":5.0}', None),
    ('{"count":2,"sum":3.0,"sumOfSquares":-Infinity}', None),
    ('{"count":"NaN","sum":3.0,"sumOfSquares":5.0}', None),
    ('{"count":2,"sum":null,"sumOfSquares":5.0}', None),
    ("null", None),
    ("[1,2,3]", None),
    ("", None),
    (None, None),
]


def test_moments_payloads(spark):
    log = log_df(spark, [(i, "A", v) for i, (v, _) in enumerate(MOMENTS)] + [(50, None, MOMENTS[0][0])])
    good = {r["seq"]: (r["n"], r["price_sum"], r["price_sum_sq"]) for r in logs.moments_records(log, "drop").collect()}
    assert good == {i: want for i, (_, want) in enumerate(MOMENTS) if want is not None}
    reasons = {r["seq"]: r["reason"] for r in logs.moments_quarantine(log).collect()}
    assert reasons[50] == "null_key" and set(reasons) == {i for i, (_, w) in enumerate(MOMENTS) if w is None} | {50}
    vol = {r["id"]: r["volatility"] for r in changelog.volatility_from_snapshots(logs.moments_records(log, "drop").filter("seq = 0")).collect()}
    assert vol == {"A": 0.5}


def test_volatility_payloads(spark):
    # Result payloads, well-formed and deliberately corrupted, made up for the test.
    rows = [
        (0, "A", '{"volatility":0.5,"id":"A","created":"1704067200000"}'),
        (1, "B", '{"volatility":-1e-9,"id":"b","created":null}'),
        (2, None, '{"volatility":1,"id":"C","created":"x"}'),
        (3, "D", '{"volatility":"1.0","id":"D","created":"1"}'),
        (4, "E", '{"volatility":1.0,"id":"E"}'),
        (5, "F", '{"volatility":1.0,"id":null,"created":"1"}'),
        (6, "G", "not json"),
        (7, "H", '{"volatility":"Infinity","id":"H","created":"1"}'),
        (8, "I", '{"volatility":Infinity,"id":"I","created":"1"}'),
    ]
    got = {r["seq"]: (r["key"], r["id"], r["volatility"], r["created"]) for r in logs.volatility_records(log_df(spark, rows), "drop").collect()}
    assert got == {0: ("A", "A", 0.5, "1704067200000"), 1: ("B", "b", -1e-9, None), 2: (None, "C", 1.0, "x"), 7: ("H", "H", float("inf"), "1")}


def test_moments_changelog_round_trip_and_idempotent_append(spark):
    prices = [22847.18, 5e-4, float("nan"), 1.2345678e7]
    log = log_df(spark, [(i, "A", repr(p)) for i, p in enumerate(prices)] + [(10, "B", "2.5")])
    running = moments.running_moments(logs.tick_records(log, "fail", dedupe=False))
    target = f"{new_run_dir(spark, 'test-changelog')}/moments_log"
    write_log_batch(changelog.moments_changelog(running), target, "run1")
    write_log_batch(changelog.moments_changelog(running), target, "run1")  # a re-run adds nothing
    written = read_written_log(spark, target)
    assert written.count() == 5
    back = {(r["id"], r["n"]): r for r in logs.moments_records(written, "drop").collect()}
    assert back[("A", 2)]["price_sum"] == 22847.18 + 5e-4
    texts = {r["seq"]: r["value"] for r in written.filter("key = 'A'").collect()}
    assert texts[1] == '{"count":1,"sum":22847.18,"sumOfSquares":5.219936339524E8}'
    assert texts[3].startswith('{"count":3,"sum":"NaN"')
    assert math.isnan(back[("A", 3)]["price_sum"]) and math.isnan(back[("A", 4)]["price_sum_sq"])


def test_volatility_changelog_text(spark):
    records = spark.createDataFrame([("A", 2, 0.5, "1751328000000"), ('O"X', 1, float("nan"), "1751328000000")],
                                    "id string, n long, volatility double, created string")
    got = {r["key"]: (r["seq"], r["value"]) for r in changelog.volatility_changelog(records).collect()}
    assert got["A"] == (2, '{"volatility":0.5,"id":"A","created":"1751328000000"}')
    assert got['O"X'] == (1, '{"volatility":"NaN","id":"O\\"X","created":"1751328000000"}')


def test_latest_by_key_and_stale_snapshots(spark):
    # Snapshots re-sent out of order and a corrupted one, made up for the test.
    rows = [(1, "A", '{"count":1,"sum":1,"sumOfSquares":1}'), (2, "A", '{"count":3,"sum":6,"sumOfSquares":14}'),
            (3, "A", '{"count":2,"sum":3,"sumOfSquares":5}'), (4, "A", "{bad"), (5, None, "x"),
            (6, "a", '{"count":1,"sum":1,"sumOfSquares":1}'), (7, "A", '{"count":3,"sum":6,"sumOfSquares":14}')]
    log = log_df(spark, rows)
    latest = {r["key"]: (r["seq"], r["value"]) for r in changelog.latest_by_key(log.select("key", "seq", "value")).collect()}
    assert latest == {"A": (7, rows[6][2]), "a": (6, rows[5][2])}
    snaps = logs.moments_records(log, "drop")
    stale = [(r["seq"], r["n"], r["prior_max_n"]) for r in changelog.stale_snapshots(snaps, chunk_span=2).collect()]
    assert stale == [(3, 2, 3)]
    newest = {r["id"]: r["n"] for r in changelog.latest_moments(snaps).collect()}
    assert newest == {"A": 3, "a": 1}


def test_input_fingerprint_names_the_input(spark, tables_dir):
    from volatica.sources.log_sink import input_fingerprint
    from volatica.sources.tables import read_table

    small = read_table(spark, tables_dir("sf0.001"), "tick_log")
    other = read_table(spark, tables_dir("sf0.01"), "tick_log")
    assert input_fingerprint(small) == input_fingerprint(read_table(spark, tables_dir("sf0.001"), "tick_log"))
    assert input_fingerprint(small) != input_fingerprint(other)
    assert input_fingerprint(small) != input_fingerprint(small, other)
