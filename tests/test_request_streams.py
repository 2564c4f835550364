"""Streams over both request logs give what a replay of the requests gives, also after restarts."""

import datetime as dt
import random

from trackspark.streaming import fresh, sessions
from trackspark.streaming.sinks import read_batches

START = dt.datetime(2025, 3, 1)
ANSWERS = "request_id bigint, user_id bigint, cluster int, rank int, row_id bigint, Title string, Artist string"


def test_sessions_of_late_and_repeated_requests(spark, tmp_path):
    draw = random.Random(1)
    rows = []
    for k in range(400):
        asked = START + dt.timedelta(minutes=draw.randrange(20_000))
        late = draw.choice([0, 0, 0, 1, 60, 4000, 4400])
        rows.append((k, k % 5, asked, asked + dt.timedelta(minutes=late)))
    rows += [(1000, 9, START, START), (1001, 9, START + dt.timedelta(minutes=30), START + dt.timedelta(minutes=30)), (1002, 9, START + dt.timedelta(minutes=60, microseconds=1), START + dt.timedelta(minutes=61))]
    rows = sorted([*rows, *rows[::9]], key=lambda r: r[3])
    end = START + dt.timedelta(days=400)
    parts = [rows[:150], rows[150:300], rows[300:], [(5000, -1, end, end)]]
    paths = [str(tmp_path / name) for name in ("likes", "segments")]
    for part in parts:
        for k, path in enumerate(paths):
            spark.createDataFrame([r for r in part if r[0] % 2 == k], sessions.REQUEST_SCHEMA).write.mode("append").parquet(path)
        sessions.start_session_stream(spark, *paths, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    expected, last = [], {}
    for k, user, asked, received in sorted(set(rows), key=lambda r: (r[1], r[2])):
        if received - asked > dt.timedelta(days=3):
            continue
        if user not in last or asked - last[user][2] > dt.timedelta(minutes=30):
            last[user] = [user, asked, asked, 0, 0]
            expected.append(last[user])
        last[user][2] = asked
        last[user][3 + k % 2] += 1
    assert sorted(map(tuple, read_batches(spark, str(tmp_path / "out")).collect())) == sorted(map(tuple, expected))


def test_users_never_get_a_track_twice(spark, tmp_path):
    # Tracks 0 to 39; some have rows in two segments, some no title, and one has many rows.
    rows = [(k, k % 2, None if k % 10 == 9 else f"t{k}", "x") for k in range(40)] + [(100 + k, 1, f"t{4 * k}", "x") for k in range(5)] + [(200 + k, 0, "t0", "x") for k in range(9)]
    fresh.track_lists(spark.createDataFrame(rows, "row_id long, cluster int, Title string, Artist string"), 1).write.parquet(str(tmp_path / "lists"))
    lists = spark.read.parquet(str(tmp_path / "lists"))
    track = {row[0]: row[2] or row[0] for row in rows}
    draw = random.Random(4)
    requests = [(k, draw.choice([1, 1, 2, 3]), START + dt.timedelta(minutes=k // 2), draw.choice([0, 1, 1, None, 7, -1]), draw.choice([None, f"t{draw.randrange(40)}"])) for k in range(60)]
    schema = "request_id long, user_id long, received_at timestamp, cluster int, Title string, Artist string"
    for part in (requests[:25], requests[25:30] + requests[20:25], requests[30:]):  # some requests are delivered again
        spark.createDataFrame([(*r, "x") for r in part], schema).write.mode("append").parquet(str(tmp_path / "requests"))
        stream = fresh.with_liked_place(spark.readStream.schema(schema).parquet(str(tmp_path / "requests")), lists)
        fresh.start_fresh_stream(stream, lists, str(tmp_path / "out"), str(tmp_path / "checkpoint"), picks=4).awaitTermination()
    found = {}
    for row in read_batches(spark, str(tmp_path / "out"), ANSWERS).collect():
        found.setdefault(row.request_id, {})[row["rank"]] = row.row_id
    known = {}
    for request_id, user, _, cluster, liked in requests:
        seen = known.setdefault(user, set())
        seen.add(liked)
        left = {track[row[0]] for row in rows if row[1] == cluster} - seen
        given = found.get(request_id, {})
        assert sorted(given) == list(range(1, min(4, len(left)) + 1))
        names = {track[row] for row in given.values()}
        assert len(names) == len(given) and names <= left
        assert all((row, cluster) in {r[:2] for r in rows} for row in given.values())
        seen |= names
