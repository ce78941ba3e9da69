"""Fingerprint groups, whitened components and vector codes, against plain versions."""

import hashlib
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from memberflow.llm import simhash, vector_codes, whitening

ODD = [None, [], [None, 1.0, 2.0, 3.0], [float("nan"), 1.0, 2.0, 3.0], [1.0, float("inf"), 2.0, 3.0]]


def plain_print(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    if not words:
        return 0
    windows = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(w.encode(), 42) for w in windows]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Position of the first member of each value's component."""
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_prints_and_groups_of_texts(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "ONE two\x0bthree", "straße École ÉCOLE x y", "a b c d", "a b c d e"]
    for _ in range(20):
        base = rng.choice(words, 120).tolist()
        texts += [" ".join(base), " ".join(base), " ".join([*base[:-1], "other"])]
    rows = [(i, t, "kept out") for i, t in enumerate(texts)] + [(None, "One", "x"), (3, "One", "x")]
    got = simhash.fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    groups = plain_groups([plain_print(t) for t in texts])
    assert len(got) == len(rows)
    for row in got:
        at = 3 if row.doc_id is None else row.doc_id
        assert (row.fingerprint, row.component_id) == (f"{plain_print(texts[at]):016x}", groups[at])


def test_long_texts_are_hashed_in_slices(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(1000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "SLICE", 64)
    assert simhash.fingerprint(text) == whole == plain_print(text)


@pytest.mark.parametrize("crowd", [16, simhash.CROWD])
def test_crowded_groups_keep_every_link(spark, monkeypatch, crowd):
    """Hundreds of near values around one centre, chains that lead away from it, and lone values."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.default_rng(5)

    def flipped(value, n):
        for bit in rng.choice(64, n, replace=False):
            value ^= 1 << int(bit)
        return value

    centre = int(rng.integers(1 << 62))
    values = {flipped(centre, int(rng.integers(0, 9))) for _ in range(600)}
    for start in list(values)[:40]:
        for _ in range(4):
            start = flipped(start, 4)
            values.add(start)
    values = sorted(values | {int(x) for x in rng.integers(1 << 62, size=200)})
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.near_prints(spark.createDataFrame([(x,) for x in signed], "print long").repartition(3)).collect()
    place = {x: i for i, x in enumerate(signed)}
    pairs = {(place[a], place[b]) for a, b in links}
    assert all((values[a] ^ values[b]).bit_count() <= 4 for a, b in pairs)
    group = list(range(len(values)))
    for a, b in pairs:
        if group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert group == plain_groups(values)


def test_large_groups_are_compared_where_they_meet(spark):
    """A thousand near values need neither all their pairs nor the values around each of them."""
    rng = np.random.default_rng(8)
    near = {sum(1 << int(b) for b in rng.choice(62, 3, replace=False)) for _ in range(1000)}
    found = simhash._compare(simhash._index(spark.createDataFrame([(x,) for x in near], "print long"))).distinct().collect()
    assert all(r.b is not None for r in found)
    assert len(near) - 1 <= len(found) < 60 * len(near)


def test_codeword_keys_survive_four_flipped_bits():
    rng = np.random.default_rng(6)
    values = rng.integers(1 << 63, size=500, dtype=np.uint64)
    other = values.copy()
    for i in range(len(other)):
        for bit in rng.choice(64, 4, replace=False):
            other[i] ^= np.uint64(1 << int(bit))
    mine, theirs = (set(zip(*(x.tolist() for x in simhash.index_keys(v)), strict=True)) for v in (values, other))
    assert {owner for _, owner in mine & theirs} == set(range(500))


def test_no_documents(spark):
    assert simhash.fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def vectors(spark, values, extra=()):
    rows = [(i, i % 3 or None, [float(x) for x in v], "x") for i, v in enumerate(values)]
    rows += [(1000 + i, 1, v, "x") for i, v in enumerate(extra)]
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, code string").repartition(3)


def test_cross_products_are_exact():
    rng = np.random.default_rng(1)
    for low, high in ((-5, 6), (10 ** 12, 10 ** 12 + 3), (-(1 << 40), 1 << 40)):
        block = rng.integers(low, high, (130, 5))
        assert (whitening.cross_products(block) == block.astype(object).T @ block.astype(object)).all()


def test_whitened_components(spark):
    rng = np.random.default_rng(2)
    values = (rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4))).astype(np.float32)
    got = whitening.whitened_components(vectors(spark, values, ODD)).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(64 * values.astype(float)) + 1_000_000
    centred = whole - whole.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 200)
    assert got.vec_id.nunique() == 200 and set(got.n) == {200} and set(got.component) == {1, 2, 3, 4}
    expected = centred @ directions[:, ::-1] / np.sqrt(variances[::-1])
    assert np.abs(np.abs(got.whitened.to_numpy().reshape(200, 4)) - np.abs(expected)).max() < 1e-8
    assert np.allclose(got.explained[:4], variances[::-1] / variances.sum())
    exact = ((200 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert got.deviation.to_numpy()[::4].tolist() == exact.astype(int).tolist()
    assert got.identity_error.max() < 1e-9


def test_components_without_variance_are_null(spark):
    got = whitening.whitened_components(vectors(spark, [[1, 2, 5, 5], [3, 6, 5, 5], [3, 6, 5, 5]])).collect()
    assert len(got) == 12 and all((r.whitened is None) == (r.component > 1) for r in got)
    assert whitening.whitened_components(vectors(spark, [], ODD)).collect() == []


def plain_codes(values, rounds=4, entries=256):
    parts = np.floor(1024 * values.astype(float)).astype(np.int64).reshape(len(values), 4, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()

    def nearest():
        distances = ((parts[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        chosen, _ = nearest()
        for p in range(4):
            for e in range(books.shape[1]):
                if (chosen[:, p] == e).any():
                    books[p, e] = parts[chosen[:, p] == e, p].sum(axis=0) // (chosen[:, p] == e).sum()
    return *nearest(), books


@pytest.mark.parametrize("rows", [3, 40, 900])
def test_vector_codes(spark, rows):
    rng = np.random.default_rng(rows)
    values = rng.normal(size=(rows, 8)).round(1 if rows == 900 else 3).astype(np.float32)  # ties at one digit
    got = {r.vec_id: r for r in vector_codes.compressed_embeddings(vectors(spark, values, ODD)).collect()}
    chosen, errors, books = plain_codes(values)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert sorted(got) == list(range(rows))
    for i, row in got.items():
        same = [errors[j] for j in range(rows) if j % 3 == i % 3]
        assert (row.code, row.error, row.label_error) == ("".join(f"{c:02x}" for c in chosen[i]), errors[i], sum(same))
        assert row.codebooks_sha256 == digest


def test_bounds_never_hide_the_nearest_entry():
    """Entries that move at random, over many rounds with ever shorter lists."""
    rng = np.random.default_rng(9)
    parts, book = rng.integers(-300, 300, (400, 3)), rng.integers(-300, 300, (64, 3))
    found, listed = vector_codes.search(parts, book, 12), 12
    for turn in range(12):
        new = book + rng.integers(-20, 21, book.shape) * (rng.random((64, 1)) < 0.4)
        moved = np.sqrt(((new - book) ** 2).sum(axis=1))
        book, listed = new, max(2, listed - turn % 2)
        found = vector_codes.update(parts, book, moved, found, listed)
        distances = ((parts[:, None] - book) ** 2).sum(axis=2)
        assert (found.entries[:, 0] == distances.argmin(axis=1)).all() and (found.distance == distances.min(axis=1)).all()


def test_vectors_that_cannot_be_used(spark):
    assert vector_codes.compressed_embeddings(vectors(spark, [], ODD)).collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compressed_embeddings(vectors(spark, [[1, 2, 3]]))
