"""Language rules, whitening and periodic runs against plain computations, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from effortlens.llm import divergence, periodic_runs, spectrum, whitening

SCHEMA = "doc_id long, text string, lang string, known string, words string, x double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    """Invented prose in two languages, the same as tables, capitals and signs, and odd texts."""
    chance = random.Random(11)
    clean, junk = [], []
    for lang, common in (("aa", "the of and to in is it as".split()), ("bb", "der die und das ist zu in von".split())):
        rare = ["".join(chance.choices("abcdefghijé", k=chance.randint(3, 9))) for _ in range(800)]
        prose = lambda: [chance.choice(common if chance.random() < 0.4 else rare) for _ in range(chance.randint(60, 400))]
        clean += [(" ".join(prose()) + ".", lang) for _ in range(80)]
        junk += [(" | ".join(chance.choices(rare, k=90)), lang), (" ".join(prose()).upper(), lang), (" ".join(w + "&&&" for w in prose()), lang)]
    odd = ["", " \t\n", "one", "a b c a b c a b c", "a a a a", "x y x y", "line\nline\n\n line\nline", "w " * 30_000, "😀 # é\x1c 😀"]
    return clean, junk, [(t, "aa") for t in odd] + [(None, "aa"), ("no language", None), (clean[0][0], None), ("only one", "cc")]


CLEAN, JUNK, ODD = _texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, lang, "k", None, 0.5) for i, (t, lang) in enumerate(CLEAN + JUNK + ODD)]
    return spark.createDataFrame(rows + [rows[0], (None, *rows[1][1:])], SCHEMA).repartition(3).persist()


def _counts(text):
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = {}
    for window in windows:
        times[window] = times.get(window, 0) + 1
    repeated = {j for i, window in enumerate(windows) if times[window] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_verdicts_by_language(documents):
    rows = divergence.language_verdicts(documents).collect()
    texts = {i: t or "" for i, (t, _) in enumerate(CLEAN + JUNK + ODD)} | {None: CLEAN[1][0]}
    assert len(rows) == documents.count()
    for row in rows:
        assert tuple(row)[1:6] == _counts(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        if row.doc_id is None or row.doc_id < len(CLEAN) + len(JUNK):
            assert row.kept == (row.doc_id is None or row.doc_id < len(CLEAN)), row


def test_distance_is_jensen_shannon(spark):
    p, q = [0.5, 0.5, 0.0], [0.25, 0.0, 0.75]
    distance = lambda a, b: spark.sql(f"SELECT {divergence._distance('a', 'b')} FROM VALUES (array{tuple(map(float, a))}, array{tuple(map(float, b))}) AS t(a, b)").first()[0]
    middle = [(a + b) / 2 for a, b in zip(p, q)]
    entropy = lambda s: -sum(x * np.log2(x) for x in s if x)
    assert distance(p, q) == pytest.approx(np.sqrt(entropy(middle) - (entropy(p) + entropy(q)) / 2))
    assert distance(p, p) == 0 and distance([1, 0], [0, 1]) == pytest.approx(1)


def test_no_documents(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert divergence.language_verdicts(nothing).count() == 0
    assert periodic_runs.find_runs(nothing).count() == 0


def test_spectrum_follows_the_scatter():
    chance = np.random.default_rng(0)
    rows = np.floor(chance.normal(size=(300, 7)) * 99) + 100_000
    rows[50:150], rows[:, 3], rows[:, 5] = rows[50], rows[:, 4], 8
    parts = [spectrum.Spectrum.empty(7) for _ in range(3)]
    for i, row in enumerate(rows):
        parts[i // 140].add(row)
    parts[0].join(parts[1])
    parts[0].join(parts[2])
    off = rows - rows.mean(axis=0)
    seen = parts[0]
    assert np.allclose(seen.vectors * seen.values @ seen.vectors.T, off.T @ off, rtol=0, atol=1e-10 * seen.values[-1])
    assert np.allclose(seen.vectors.T @ seen.vectors, np.eye(7), atol=1e-12)


def test_whitening_equals_a_dense_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN", 3)
    chance = np.random.default_rng(1)
    data = (chance.normal(size=(400, 10)) * np.linspace(0.4, 0.1, 10)).astype(np.float32)
    data[100:220] = data[100]
    odd = [(None, data[0].tolist()), (5, data[5].tolist()), (900, None), (901, []), (902, [float("nan")] * 10), (903, [None] * 10), (904, [1.0])]
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(data.tolist())] + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 AS x", "2 AS task").repartition(11)
    found = whitening.whitened_vectors(vectors).collect()
    whole = np.floor(1024 * np.vstack([data, data[[0, 5]]]).astype(float)) + 100_000
    n, sums = len(whole), whole.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    variances, axes = variances[::-1], axes[:, ::-1]
    assert len(found) == n * 8
    sides = {}
    for row in found:
        i, c = 400 if row.vec_id is None else row.vec_id, row.component - 1
        want = (whole[i] - sums / n) @ axes[:, c] / np.sqrt(variances[c])
        sides.setdefault(c, np.sign(row.whitened * want))
        assert row.whitened == pytest.approx(sides[c] * want, abs=1e-8) and row.n == n
        assert row.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(whole[i], sums))
        assert row.explained == pytest.approx(variances[c] / variances.sum()) and row.identity_error < 1e-9
    same = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, embedding array<float>")
    assert whitening.whitened_vectors(same).count() == 0 and whitening.whitened_vectors(same.limit(0)).count() == 0


def _plain_runs(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        for stretch in re.finditer("1+", "".join(str(int(s)) for s in same)):
            start, end = stretch.start(), stretch.end() + period
            part = words[start:end]
            if end - start >= max(6, 4 * period) and not any(part[d:] == part[:-d] for d in range(1, period)):
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_of_many_periods(spark):
    chance, texts = random.Random(3), [None, "", "a " * 5, "a " * 6, "a " * 20_000, "a b\nA\tb " * 9]
    for _ in range(250):
        words = []
        letters = "abcdefghijklmnop"[: chance.choice([1, 2, 3, 16])]
        while len(words) < 200:
            piece = chance.choices(letters, k=chance.randint(1, 45))
            words += piece * chance.choice([1, 1, 3, 4, 6]) + piece[: chance.randint(0, len(piece))]
        texts.append(" ".join(words))
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[9]), (9, texts[9])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS runs", "1 AS start")
    for row in periodic_runs.run_digests(documents).collect():
        words = WORD.findall(texts[9 if row.doc_id is None else row.doc_id] or "")
        runs = [(0, len(words), 1)] if len(words) > 1000 else _plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert tuple(row)[1:] == (
            len(runs), *best, 1000 * best[1] // best[2] if runs else None, digest("".join("%d,%d,%d\n" % r for r in runs)),
            digest(" ".join(w for i, w in enumerate(words) if i not in gone)),
        )
