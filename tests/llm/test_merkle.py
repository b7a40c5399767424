"""The Merkle manifest against a plain one over lists."""

from __future__ import annotations

from hashlib import sha256

import pytest

from weftgraph.llm import merkle, queries


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple, text: str | None = None) -> str:
    doc_id, source, lang, n_chars, own = row
    values = [doc_id, source, lang, n_chars, own if text is None else text]
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root of a tree and the siblings of every leaf, level by level."""
    paths: list[list] = [[] for _ in leaves]
    at, nodes = list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((nodes[i // 16 * 16 : i], nodes[i + 1 : i // 16 * 16 + 16]))
        nodes = [_h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def _expected(rows: list[tuple]) -> set[tuple]:
    from zlib import crc32

    groups: dict[str | None, list[tuple]] = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
    trees = [_tree([_leaf(r) for r in groups[name]]) for name in names]
    root, above = _tree([subroot for subroot, _ in trees])
    found = set()
    for name, (subroot, paths), beyond in zip(names, trees, above):
        for row, path in zip(groups[name], paths):
            path = path + beyond
            lower = row[0] is not None and crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            node = _leaf(row, "".join(c.lower() if c < "\x80" else c for c in row[4])) if lower else _leaf(row)
            proof = _h(*(x for left, right in path for x in left + right))
            for left, right in path:
                node = _h(*left, node, *right)
            found.add((row[0], _leaf(row), subroot, root, proof, node, node == root))
    return found


COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def _found(spark, tmp_path, rows: list[tuple]) -> list[tuple]:
    spark.createDataFrame([(*r, "x") for r in rows], f"{COLUMNS}, node string").write.parquet(f"{tmp_path}/documents.parquet")
    return [tuple(r) for r in queries.dataset_manifest(spark, str(tmp_path)).collect()]


def test_manifest_equals_plain_trees(spark, tmp_path):
    rows = [(i, "big", "en", 5, f"Text {i} É") for i in range(300)]  # more leaves than one stored subtree
    rows += [(1000 + i, "mid", None, None, f"text {i}") for i in range(17)]
    rows += [(2000, "one", "de", 3, None), (2001, None, "de", 0, ""), (2002, "", "de", 3, "ABC")]
    rows += [(5, "big", "en", 5, "another with this id"), (None, "big", "en", 5, "No id"), (3000, "é", "fr", 1, "A")]
    rows += [(4000 + i, f"s{i}", "en", 1, "Many sources") for i in range(20)]
    found = _found(spark, tmp_path, rows)
    assert len(found) == len(rows)
    assert set(found) == _expected(rows)
    assert {r[-1] for r in found} == {True, False}


@pytest.mark.parametrize("rows", [[], [(7, "a", "en", 1, "x")], [(7, "a", "en", 1, "x")] * 3])
def test_manifest_of_small_tables(spark, tmp_path, rows):
    found = _found(spark, tmp_path, rows)
    assert len(found) == len(rows)
    if rows:
        assert set(found) == _expected(rows)


def test_levels_between_the_stored_ones_are_not_written(spark):
    leaves = spark.range(300).selectExpr("'t' as tree", "id as at", "300L as n", "sha2(string(id), 256) as node")
    assert [level.count() for level in merkle.stored_levels(leaves)] == [300, 2, 1]
