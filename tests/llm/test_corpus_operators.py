"""Each corpus operator against a plain computation, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from effortlens.llm import (
    chat_repair, components, curriculum, exact_duplicates, gap_coding, near_duplicates, packing, piece_encoder, quality, repeated_passages,
    token_files, url_lists, vector_search,
)

SCHEMA = "doc_id long, text string, source string, suspect_id string, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _rows():
    """Invented prose with copies, near copies and shared passages, and odd rows."""
    chance = random.Random(7)
    words = ["".join(chance.choices("abcdeé", k=chance.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(chance.choices(words, k=chance.randint(5, 120))) + "." for _ in range(60)]
    passage = " ".join(chance.choices(words, k=30))
    texts += [texts[3], texts[3].replace(" ", "\n"), texts[4] + " more", f"{texts[5]} {passage}", f"{passage} {texts[6]}", f"{passage} {passage}"]
    texts += [None, "", " \t", "one", "One", "x y   z\x1c q", "word " * 3000, "<|endoftext|> a"]
    rows = [(i, t, "abc"[i % 3] if i % 10 else None, "extra", 0.5) for i, t in enumerate(texts)]
    return rows + [rows[8], (None, texts[9], "a", None, None)]


ROWS = _rows()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return path, lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _key(doc_id):
    return (doc_id is None, doc_id or 0)


def test_gap_coding_round_trip():
    for values in ([], [0], [0, 0, 5, 5], [2**64 - 1], sorted(random.Random(1).choices(range(10**9), k=999))):
        assert gap_coding.decode(gap_coding.encode(np.array(values, np.uint64))).tolist() == values


def test_exact_duplicates(documents, nothing):
    found = exact_duplicates.duplicate_groups(documents).collect()
    groups: dict = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), _key(doc_id), doc_id))
    want = [(i, min(g)[2], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, _, i in g]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == sorted(want, key=repr)
    kept = exact_duplicates.without_exact_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(groups)
    assert exact_duplicates.duplicate_groups(nothing).count() == 0


def test_token_files_round_trip(documents, nothing):
    path, encode = _tokenizer("byte_bpe_50k.json")
    found = token_files.token_file_digests(documents, path, 2).orderBy("start").collect()
    start = 0
    for row, (doc_id, text, *_) in zip(found, sorted(ROWS, key=lambda r: (_key(r[0]), r[1] or "")), strict=True):
        ids = np.array([*encode(text), 2])
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), token_files.ids_crc32(ids))
        start += len(ids)
    assert token_files.token_file_digests(nothing, path, 2).count() == 0


def test_rank_coding_of_wide_ids():
    ids = np.random.default_rng(1).integers(0, 2**31, 70_000).astype(np.uint32)
    assert (token_files.unpack_ids(*token_files.pack_ids(ids), len(ids)) == ids).all()


def test_packing_keeps_every_id_in_order(documents, nothing):
    path, encode = _tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(documents, path, 1, length=64).orderBy("sequence_id", "offset").collect()
    stream, used = [i for row in pieces for i in row.ids], {}
    assert stream == [i for r in sorted(ROWS, key=lambda r: (_key(r[0]), r[1] or "")) for i in [*encode(r[1]), 1]]
    for row in pieces:
        assert row.offset == used.get(row.sequence_id, 0) and row.length == len(row.ids)
        used[row.sequence_id] = row.offset + row.length
    assert sorted(used) == list(range(len(used))) and max(used.values()) <= 64
    assert packing.pack_documents(nothing, path, 1).count() == 0


def test_cheapest_sequence_ends():
    chance = random.Random(5)
    ends = np.cumsum([chance.randint(1, 9) for _ in range(40)])
    penalties = np.array([chance.choice([0, 4, 24]) for _ in ends])
    waste = lambda n: 0 if n & (n - 1) == 0 else 32 - n
    cost = {0: 0}
    for end, penalty in zip(ends.tolist(), penalties.tolist()):
        cost[end] = min(c + waste(end - a) for a, c in cost.items() if end - a <= 32) + penalty + packing.SEQUENCE_COST
    chosen = packing.best_ends(ends, penalties, 32)
    lengths = np.diff(ends[chosen], prepend=0)
    assert sum(map(waste, lengths.tolist())) + penalties[chosen].sum() + packing.SEQUENCE_COST * len(chosen) == cost[int(ends[-1])]


def test_source_mix(documents, nothing):
    plan = curriculum.mixing_plan(documents).collect()
    sizes: dict = {}
    for row in plan:
        sizes[row.source] = sizes.get(row.source, 0) + row.size
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, total = {}, sum(sizes.values())
    while True:  # share, stop at the limit, share the excess again
        level = (total - sum(targets.values())) / sum(w for s, w in weight.items() if s not in targets)
        over = [s for s in sizes if s not in targets and level * weight[s] > 3 * sizes[s]]
        if not over:
            break
        targets |= {s: 3 * sizes[s] for s in over}
    for source, size in sizes.items():
        own = [r for r in plan if r.source == source]
        target = targets.get(source, level * weight[source])
        assert own[0].source_size == size and own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
        assert all(r.taken <= 3 * r.size and all(0 <= p <= 1 for p in r.positions) for r in own)
    assert curriculum.mixed_documents(documents).columns == documents.columns
    assert curriculum.mixing_plan(nothing).count() == 0


def test_repeated_passages(documents, nothing):
    found = {(r.doc_id, r.n_words, r.n_removed, r.kept) for r in repeated_passages.without_repeated_passages(documents).collect()}
    seen, want = set(), set()
    for doc_id, text, *_ in sorted(ROWS, key=lambda r: (_key(r[0]), r[1] or "")):
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want.add((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert found == want
    assert repeated_passages.passage_digests(nothing).count() == 0


def test_near_duplicates(documents, nothing):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_components(documents, words=2).collect()}
    sets, root = {}, {}
    for doc_id, text, *_ in ROWS:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id], root[doc_id] = {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set(), doc_id
    for a in sets:
        for b in sets:
            if None not in (a, b) and a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates.without_near_duplicates(documents).columns == documents.columns
    assert near_duplicates.near_duplicate_components(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "id long, root long").repartition(7)
    assert {(r.id, r.root) for r in components.components(links, task_links=60).collect()} == {(i, 0) for i in range(1, 301)}


def test_quality_on_held_out_rows(spark, nothing):
    chance = random.Random(2)
    words = ["".join(chance.choices("abcdefgh", k=6)) for _ in range(500)]
    good = lambda: " ".join(chance.choices(words, k=80)) + "."
    bad = lambda: " ".join([chance.choice(words) + "$$$"] * 40)
    documents = spark.createDataFrame([(i, bad() if i % 4 == 0 else good()) for i in range(400)] + [(400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)] + [(900, 1), (400, None)], "doc_id long, quality int")
    scores = quality.quality_scores(documents, labels, F.col("doc_id") % 5 == 0).collect()
    assert len(scores) == 401 and all(0 <= r.score <= 1 for r in scores)
    assert np.mean([r.predicted == int(r.doc_id % 4 != 0) for r in scores if r.held_out and r.doc_id < 400]) > 0.95
    assert quality.quality_scores(nothing, labels, F.lit(False)).count() == 0


def test_nearest_vectors(spark):
    chance = np.random.default_rng(4)
    rows = [(i, chance.normal(size=6).tolist()) for i in range(700)]
    rows += [(700 + i, rows[50][1]) for i in range(40)] + [(800, None), (850, [float("nan")] * 6), (900, [None] * 6), (950, []), (1000, [3e30] * 6)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    usable = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in rows if v and None not in v and np.isfinite(v).all()}
    want = set()
    for query in (i for i in usable if i % 50 == 0):
        product = lambda v: max(1 - 2**63, min(2**63 - 1, sum(a * b for a, b in zip(usable[query], v))))
        scores = sorted((-product(v), i) for i, v in usable.items() if i != query)[:5]
        want |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_url_lists_over_time(spark):
    day = lambda n: datetime(2021, 1, n)
    entries = [
        ("spam", "bad.org", day(5), "block"), ("spam", "bad.org", day(10), "remove"), ("spam", "bad.org", day(20), "block"),
        ("safe", "bad.org/docs", day(1), "allow"), (None, "x.org", day(1), "block"), ("spam", "sub.ok.org", day(1), "block"),
    ]
    captures = [
        ("http://bad.org/a", day(4), False), ("https://m.BAD.org./a", day(5), True), ("http://bad.org", day(10), False),
        ("http://bad.org/docs/1", day(25), False), ("http://bad.org/x", day(25), True), ("http://ok.org", day(9), False),
        ("http://notbad.org", day(6), False), (None, day(6), False), ("mailto:x", day(6), False), ("http://bad.org/a", None, False), ("http://bad.org/x", day(25), True),
    ]
    captures = spark.createDataFrame(captures, "url string, fetched_at timestamp, pattern boolean")
    judged = url_lists.judge_captures(captures, spark.createDataFrame(entries, "list_name string, pattern string, effective_at timestamp, action string"))
    rows = judged.collect()
    assert len(rows) == 11 and all(r.verdict.blocked == r.pattern for r in rows)


def test_cheapest_role_repair():
    cost = lambda *roles: min(chat_repair.best_repair(list(roles))[0][1:])
    assert cost("system", "user", "assistant") == 0
    assert cost("user", "user", "assistant") == chat_repair.MERGE
    assert cost("assistant", "user") == chat_repair.INSERT
    assert cost("user", None) == chat_repair.GUESS


def _rendered(turns):
    """Each conversation's whole text, numbers of turns and rows."""
    found: dict = {}
    for row in sorted(chat_repair.repaired_conversations(turns).collect(), key=lambda r: r.part):
        text, n, rows = found.get(row.conv_id, ("", 0, 0))
        found[row.conv_id] = text + row.text, n + row.n_turns, rows + 1
    return found


def _cheapest_cost(roles):
    """By trying every way to keep, merge, relabel or put in turns."""
    costs = {None: 0}
    for role in roles:
        after: dict = {}
        for state, cost in costs.items():
            for target in chat_repair.ROLES:
                change = 0 if role == target else chat_repair.RELABEL if role in chat_repair.ROLES else chat_repair.GUESS
                ways = [chat_repair.MERGE] if target == state else []
                ways += [0] if target in chat_repair.LEGAL[state] else []
                ways += [chat_repair.INSERT for empty in chat_repair.LEGAL[state] if target in chat_repair.LEGAL[empty]]
                if ways:
                    after[target] = min(after.get(target, 10**9), cost + change + min(ways))
        costs = after
    return min(costs.values())


def test_conversations_are_whole_whatever_their_turn_numbers(spark, monkeypatch):
    # Turns made up for the test; conversations 0 to 29 are short, 30 and 31 are long.
    chance = random.Random(9)
    lengths = [20] * 30 + [2600, 1001]
    rows = [(c, 990 + i if c % 2 else i, chance.choice(["user", "assistant", "system", "tool", None]), f"{c}-{i}.") for c, n in enumerate(lengths) for i in range(n)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    once = _rendered(turns.repartition(1))
    assert once == _rendered(turns.repartition(8))
    assert [once[c][1] for c in range(32)] == lengths and all(once[c][2] == 1 for c in range(30)) and once[30][2] == 3
    monkeypatch.setattr(chat_repair, "PART_TURNS", 10**6)
    assert {c: r[:2] for c, r in _rendered(turns).items()} == {c: r[:2] for c, r in once.items()}
    assert chat_repair.repaired_conversations(turns.limit(0)).count() == 0
    for _ in range(60):
        roles = [chance.choice(["user", "assistant", "system", "tool", None]) for _ in range(7)]
        assert min(chat_repair.best_repair(roles)[0][1:]) == _cheapest_cost(roles)


def test_long_conversations_are_repaired_as_a_whole(spark, monkeypatch):
    # Turns made up for the test.
    roles = ["assistant", "user", "user", None, "system", "tool", "assistant", "assistant", "user"]
    turns = spark.createDataFrame([(c, i, r, f"text {i}") for c in (1, None) for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r for r in chat_repair.repaired_conversations(turns).collect()}
    assert len(whole) == 2 and whole[1].n_turns == 9 and whole[1].text == whole[None].text
    said = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", whole[1].text, re.S)
    assert "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in said) == whole[1].text
    for before, (role, _) in zip([None, *(r for r, _ in said)], said):
        assert role in chat_repair.LEGAL[before]
    assert re.findall(r"text \d", whole[1].text) == [f"text {i}" for i in range(9)]


def _alike_for_sums():
    """Two words, made up so that weighted sums of their letters agree modulo 2**64."""
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    return "".join("ab"[s] for s in signs), "".join("ba"[s] for s in signs)


def test_made_up_words_stay_apart(spark):
    one, other = _alike_for_sums()
    rows = [(1, f"{one} x " * 30), (2, f"{other} x " * 30), (3, one), (4, other)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for name, end_id in (("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 1)):
        path, encode = _tokenizer(name)
        found = {r.doc_id: r.ids_crc32 for r in token_files.token_file_digests(documents, path, end_id).collect()}
        assert found == {i: token_files.ids_crc32(np.array([*encode(t), end_id])) for i, t in rows}
    removed = {r.doc_id: r.n_removed for r in repeated_passages.passage_digests(documents).collect()}
    assert removed[1] == removed[2] > 0 and removed[3] == 0
    assert all(r.kept for r in near_duplicates.near_duplicate_components(documents, words=2).collect())


def test_tokenizers_that_join_words_are_refused():
    with pytest.raises(ValueError):
        piece_encoder.PieceEncoder('{"version": "1.0", "pre_tokenizer": null, "model": {"type": "BPE", "vocab": {}, "merges": []}}')


def test_rows_of_one_document_id_are_mixed_for_themselves(spark):
    rows = [(1, f"{w} b c", s, w) for w, s in (("a", "x"), ("b", "x"), ("c", "y"), ("c", "y"))] + [(None, "d e", "y", "e"), (2, None, None, "f")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, place string")
    taken = {}
    for row in curriculum.mixing_plan(documents).collect():
        taken[row.doc_id, row.source] = taken.get((row.doc_id, row.source), 0) + len(row.positions)
    mixed = {}
    for row in curriculum.mixed_documents(documents).collect():
        assert tuple(row) in rows
        mixed[row.doc_id, row.source] = mixed.get((row.doc_id, row.source), 0) + 1
    assert mixed == {k: n for k, n in taken.items() if n}


def test_url_lists_against_a_nested_loop(spark):
    # Captures and list entries made up for the test.
    chance = random.Random(4)
    hosts = ["a.com", "m.a.com", "b.com", "x.b.com", "c.org", "com"]
    day = lambda: datetime(2021, 1, chance.randint(1, 28))
    entries = [(chance.choice(["l1", "l2"]), chance.choice(hosts[:5] + ["a.com/p", "c.org/q", "org"]), day(), chance.choice(["block", "allow", "off"])) for _ in range(40)]
    captures = [(f"https://{chance.choice(hosts)}/{chance.choice('pq')}", day(), i) for i in range(200)]

    def blocked(url, time):
        host, folder = url.split("/")[2:4]
        labels = host.split(".")
        found = []
        for name in ("l1", "l2"):
            for pattern in [".".join(labels[i:]) for i in range(len(labels))] + [f"{host}/{folder}"]:
                past = [(t, {"block": 2, "allow": 1, "off": 0}[a]) for n, p, t, a in entries if (n, p) == (name, pattern) and t <= time]
                if past and max(past)[1]:
                    found.append((len(pattern), max(past)[1] == 2, name))
        return bool(found) and max(found)[1]

    frame = spark.createDataFrame(captures, "url string, fetched_at timestamp, host_ int").selectExpr("*", "'h' AS host", "1 AS _site_host", "2 AS capture")
    for known in (entries, [e for e in entries if e[1] != "org"], []):
        lists = spark.createDataFrame(known, "list_name string, pattern string, effective_at timestamp, action string")
        judged = url_lists.judge_captures(frame, lists)
        assert judged.columns == [*frame.columns, "verdict"]
        entries = known
        assert {r.host_: r.verdict.blocked for r in judged.collect()} == {i: blocked(u, t) for u, t, i in captures}
    assert url_lists.judge_captures(frame.limit(0), lists).count() == 0
