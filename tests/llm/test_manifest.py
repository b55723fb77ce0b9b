"""Merkle manifest against a plain tree built from lists."""

import zlib
from hashlib import sha256

import pytest

from eventlab.llm import corpus


def _h(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """Root of a list of digests, and each one's (left, right) siblings from the leaf up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, pos in enumerate(at):
            start = pos - pos % 8
            run = nodes[start:start + 8]
            paths[i].append(("".join(run[:pos % 8]), "".join(run[pos % 8 + 1:])))
        nodes, at = [_h("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)], [p // 8 for p in at]
    return nodes[0], paths


def _expected(rows):
    by_lang = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: _tree([_leaf(r) for r in by_lang[lang]]) for lang in langs}
    root, upper = _tree([trees[lang][0] for lang in langs])
    out = []
    for lang, above in zip(langs, upper):
        for row, path in zip(by_lang[lang], trees[lang][1]):
            path, tampered = path + above, list(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4]:
                tampered[4] = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])
            node = _leaf(tampered)
            for left, right in path:
                node = _h(left + node + right)
            out.append((str(row[0]), _leaf(row), trees[lang][0], root, _h("".join(a + b for a, b in path)), node, node == root))
    return sorted(out)


def _found(spark, rows, folder):
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").write.parquet(f"{folder}/documents.parquet")
    return sorted((str(r[0]), *r[1:]) for r in corpus.dataset_manifest(spark, str(folder)).collect())


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {"en": 530, "de": 8, "ß": 65, "fr": 1, None: 2}])
def test_manifest_equals_a_plain_tree(spark, tmp_path, sizes):
    rows = [(1000 * k + 7 * i, "Ä" if i % 3 else None, lang, i, None if i % 50 == 1 else f"Text {i} É" * (i % 3))
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    assert _found(spark, rows, tmp_path) == _expected(rows)


def test_manifest_on_odd_rows(spark, tmp_path):
    rows = [(1, "a", "en", 1, "X" * 50_000)] * 20 + [(None, None, None, None, None), (None, None, None, None, None), (2, "", "", 0, "")]
    assert _found(spark, rows, tmp_path) == _expected(rows)
    assert _found(spark, [], tmp_path / "empty") == []
