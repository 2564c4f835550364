"""Table versions, running distinct counts and misspelt names on small made-up tables."""

import random

import pytest

from trackspark.operators import changes, running_distinct
from trackspark.plans import artists

ROWS = "title string, artist string, x double, note string"


def test_changed_keys(spark, tmp_path):
    nan = float("nan")
    old = [("a", "z", 1.0, "n"), ("a", "z", 1.0, "n"), ("b", "z", -0.0, ""), ("c", None, nan, None), ("d", "z", 1.0, None), ("e", "z", 1.0, "n"), ("f", "z", 1.0, None), ("g", "z", 2.0, "m"), ("g", "z", 3.0, "k")]
    new = [("a", "z", 1.0, "n"), ("b", "z", 0.0, None), ("c", "", None, ""), ("d", "z", None, "1.0"), ("f", "z", 1.0, None), (None, None, 1.0, "n"), ("g", "z", 3.0, "m"), ("g", "z", 2.0, "k")]
    for name, rows in (("old", old), ("new", new)):
        changes.save_fingerprints(spark.createDataFrame(rows, ROWS), ["title", "artist"], ["x", "note"], str(tmp_path / name))
    found = changes.changed_keys(spark, str(tmp_path / "old"), str(tmp_path / "new"), ["title", "artist"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("a", "z", "changed", 2, 1), ("d", "z", "changed", 1, 1), ("e", "z", "removed", 1, 0), (None, None, "added", 0, 1), ("g", "z", "changed", 2, 2)], key=str
    )
    assert changes.changed_keys(spark, str(tmp_path / "old"), str(tmp_path / "old"), ["title", "artist"]).count() == 0


def test_counts_grow_with_files_that_are_read_once(spark, tmp_path):
    draw = random.Random(2)
    base = [(None, f"a{draw.randrange(3000)}") for _ in range(5000)]
    files = {f"f{k}": [(f"f{k}", f"a{draw.randrange(6000)}") for _ in range(2000 * (k != 2))] for k in range(5)}
    path, schema = str(tmp_path / "counts"), "file_name string, artist string"
    running_distinct.start_counts(spark.createDataFrame(base, schema), ["artist"], path)
    for some in (["f0", "f1", "f2"], ["f3", "f4"]):
        rows = spark.createDataFrame([r for f in some for r in files[f]], schema)
        running_distinct.add_files(spark, rows, spark.createDataFrame([(f,) for f in some], "file_name string"), ["artist"], path)
    seen, n = {v for _, v in base}, len(base)
    found = {r.file_name: r for r in running_distinct.counts(spark, ["artist"], path).collect()}
    assert sorted(found) == sorted(files)
    for name, rows in files.items():
        seen, n = seen | {v for _, v in rows}, n + len(rows)
        assert found[name].n_rows == n
        assert found[name].n_artist == pytest.approx(len(seen), rel=0.05)


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_one_edit_apart(spark):
    draw = random.Random(6)
    names = {"", "é", "日本", "日本語", "ab", "ba", "aab", *("".join(draw.choice("abé𝄞") for _ in range(draw.randrange(6))) for _ in range(300))}
    found = artists.one_edit_apart(spark.createDataFrame([(n,) for n in [*names, *names, None]], "name string"), "name")
    expected = {tuple(sorted((a, b), key=str.encode)) for a in names for b in names if a != b and one_edit(a, b)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_suspects_are_the_rarer_names(spark):
    rows = [("Queen",)] * 3 + [("queen ",), ("Quen",), ("Abbb",), ("Abba",), (None,)]
    found = artists.misspelt_pairs(spark.createDataFrame(rows, "Artist string"), "Artist")
    assert sorted(map(tuple, found.collect())) == [("Abba", "Abbb", 1, 1), ("Queen", "Quen", 4, 1)]
