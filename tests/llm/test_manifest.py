"""Merkle proofs against trees built row by row."""

import hashlib

import pytest

from trackspark.llm import manifest

# Extra columns whose names the operator uses itself.
DOCS = "doc_id long, source string, lang string, n_chars long, text string, text_now string, node string, place int, leaves string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels(hashes):
    found = [hashes]
    while len(hashes) > 1:
        hashes = [sha(*hashes[k : k + 16]) for k in range(0, len(hashes), 16)]
        found.append(hashes)
    return found


def climb(found, at, value):
    siblings = []
    for hashes in found[:-1]:
        first = at // 16 * 16
        run, k = hashes[first : first + 16], at - first
        siblings += run[:k] + run[k + 1 :]
        value = sha(*run[:k], value, *run[k + 1 :])
        at //= 16
    return siblings, value


def expected(rows):
    groups = {}
    for row in rows:
        leaf, now = sha(*map(written, row[:5])), sha(*map(written, (*row[:4], row[5])))
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf, now, row[0]))
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([one[2] for one in sorted(groups[name])]) for name in order}
    top = levels([trees[name][-1][0] for name in order])
    root = top[-1][0] if order else None
    for k, name in enumerate(order):
        for at, (_, _, leaf, now, doc_id) in enumerate(sorted(groups[name])):
            inside, value = climb(trees[name], at, now)
            above, value = climb(top, k, value)
            yield doc_id, leaf, trees[name][-1][0], root, sha(*inside, *above), value, value == root


def document(doc_id, source, text, now=...):
    return (doc_id, source, None if (doc_id or 0) % 3 else "en", doc_id, text, text if now is ... else now, "x", 1, "y")


MANY = [document(k, "a" if k % 3 else f"s{k % 60}", f"text {k}", f"Text {k}" if k % 7 == 0 else ...) for k in range(900)]
ODD = [
    document(1, None, None),
    document(2, "-", ""),
    document(3, "", None, ""),
    document(None, "é", "x" * 100_000, "x" * 99_999),
    document(None, "é", "no id"),
    document(5, "é", "twice"),
    document(5, "é", "twice"),
    document(5, "é", "same id"),
]


@pytest.mark.parametrize("rows", [MANY, ODD, MANY[1:2], MANY[1:3], []], ids=["many", "odd", "one", "one group", "none"])
def test_proofs_equal_those_of_trees_built_by_hand(spark, rows):
    found = manifest.document_proofs(spark.createDataFrame(rows, DOCS).repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(rows), key=str)


def test_nodes_that_many_climbs_meet_have_copies(spark, monkeypatch):
    monkeypatch.setattr(manifest, "RUNS_PER_COPY", 2)
    found = manifest.document_proofs(spark.createDataFrame(MANY, DOCS))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(MANY), key=str)
