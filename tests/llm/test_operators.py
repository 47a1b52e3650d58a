"""Every corpus operator against a plain Python version of its result."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from logsmith.llm import bpe, fingerprints, jobs, mixing, near, placement, private, quality, repeats, toxicity, vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ordered = lambda rows: sorted(rows, key=repr)


def test_mixing(docs, no_docs, rows):
    taken = mixing.mix(docs).select("row.doc_id", "row.text", "row.source", "size", "source_size", "target", "copies").collect()
    assert ordered((r.doc_id, r.text, r.size) for r in taken) == ordered((r[0], r[1], len(WORD.findall(r[1] or ""))) for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights, target, open_ = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, {}, set(names)
    while open_:
        level = (1.5 * sum(sizes.values()) - sum(target.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]} or open_
        target |= {s: min(2.0 * sizes[s], level * weights[s]) for s in full}
        open_ -= full
    for s in names:
        own = [r for r in taken if r.source == s]
        assert own[0].target == pytest.approx(target[s]) and own[0].source_size == sizes[s]
        assert abs(sum(r.size * r.copies for r in own) - target[s]) <= max(r.size for r in own)
    assert max(r.copies for r in taken) <= 2
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in taken)
    assert mixing.mix(no_docs).count() == 0


def test_placement(docs, no_docs):
    table = Counter(placement.lookup_table(["a", "b", "c"], 101))
    assert max(table.values()) - min(table.values()) <= 1
    before, after = (placement.lookup_table(names, 1009) for names in (["a", "b", "c", "d"], ["a", "b", "c"]))
    assert sum(x != y for x, y in zip(before, after, strict=True) if x != 3) < 0.2 * 1009
    placed = placement.place(docs, ["a", "b"], 101)
    assert placed.count() == docs.count() and placed.groupBy("row.doc_id").agg(F.count_distinct("shard").alias("n")).where("doc_id is not null and n > 1").count() == 0
    assert placement.place(no_docs, ["a"], 101).count() == 0


def test_bpe_gives_the_ids_of_tiktoken(docs, no_docs):
    with open(jobs.vocabulary_path(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for r in bpe.encode(docs, tokens).select("row.text", "ids", "decoded").collect():
        assert r.ids == known.encode_ordinary(r.text or "") and bytes(r.decoded).decode() == (r.text or "")
    assert bpe.encode(no_docs, tokens).count() == 0


def test_bpe_remembers_a_word_of_one_piece_only_once():
    words = bpe.SpacedWords([bytes([b]) for b in range(256)], bpe.PATTERN)
    assert words.encode("ab cd ef, cd").tolist() == list(b"ab cd ef, cd")
    assert set(words) == {"cd", "ef,"} and set(words.pieces) == {"ab", " ef", ","}


def test_bpe_keeps_ids_beside_their_rows_in_large_batches(spark):
    docs = spark.range(1200, numPartitions=1).selectExpr("id", "concat('no. ', id) AS text")
    encoded = bpe.encode(docs, [bytes([b]) for b in range(256)])
    assert encoded.where("decoded = encode(row.text, 'utf-8') AND size(ids) = length(row.text)").count() == 1200


@pytest.mark.parametrize("step", [1, 40, 10_000])
def test_sets_meet_across_batches(step):
    rng = np.random.default_rng(0)
    shingle = np.sort(np.concatenate([rng.integers(-50, 500, 3000), np.full(200, 7)]))  # one is common
    columns = (shingle, rng.permutation(len(shingle)), rng.integers(80, 120, len(shingle)), rng.integers(1, 3, len(shingle)))
    batches = (pa.RecordBatch.from_arrays([pa.array(c[i : i + step]) for c in columns], list("abcd")) for i in range(0, len(shingle), step))
    got = {tuple(r.values()) for b in near._meetings(85)(batches) for r in b.to_pylist()}
    want = set()
    for one in np.unique(shingle):
        held = [tuple(int(c[i]) for c in columns[1:]) for i in np.flatnonzero(shingle == one)]
        if len(held) > near.PAIRED:
            want |= {(number, int(near._group_node(np.array([one]))[0]), -1) for number, _, _ in held}
        else:
            want |= {(min(a, b), max(a, b), min(k, m)) for (a, n, k), (b, o, m) in combinations(held, 2) if 100 * min(n, o) >= 85 * max(n, o)}
    assert got == want


def test_near_duplicates(docs, no_docs, rows):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()

    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {g: min((rows[i][0] for i in range(len(rows)) if root[i] == g and rows[i][0] is not None), default=None) for g in root}
    got = near.near_duplicates(docs, size=4, percent=85).select("doc_id", "n_shingles", "component_id").collect()
    assert ordered(map(tuple, got)) == ordered((r[0], len(sets[i]), least[root[i]]) for i, r in enumerate(rows))
    kept = near.one_of_each(docs, size=4, percent=85)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(root, sets, strict=True) if s}) + sum(not s for s in sets)
    assert near.near_duplicates(no_docs).count() == 0


def test_near_duplicates_free_their_disk_space(docs, monkeypatch):
    deleted, discard = [], near.discard
    monkeypatch.setattr(near, "discard", lambda table: deleted.append(table.columns) or discard(table))
    plan = near.one_of_each(docs)._jdf.queryExecution().sparkPlan().toString()
    assert sum("rare" in columns for columns in deleted) == 2  # the signatures and the sets
    assert "BroadcastNestedLoopJoin BuildRight, LeftAnti" in plan  # texts that stay anyway aren't shuffled


def test_a_common_phrase_alone_makes_no_family(spark, monkeypatch):
    monkeypatch.setattr(near, "shingle_frequencies", lambda docs, size: np.zeros(1 << near.SKETCH_BITS, np.uint32))  # the phrase isn't known as frequent
    rng = np.random.default_rng(3)
    texts = [(n, " ".join(map(str, rng.integers(0, 1 << 40, 300))) + " see the terms of use before you copy") for n in range(200)]
    sets = near._signatures(spark.createDataFrame(texts, "doc_id long, text string"), 4, 85).withColumn("number", F.col("doc_id"))
    held = sets.select(F.explode("rare").alias("shingle")).groupBy("shingle").count().agg(F.max("count")).first()[0]
    assert held > near.PAIRED and near._families(sets, 85).count() == 0


def test_outlines_bound_what_two_sets_share():
    rng = np.random.default_rng(8)
    for n in (1, 7, 90, 5_000):
        a = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        for share in (0.0, 0.5, 0.95):
            b = np.unique(np.concatenate([a[: int(share * n)], rng.integers(0, 1 << 63, n // 3 + int((1 - share) * n), dtype=np.uint64)]))
            bound = near.most_shared(near.outline(a), near.outline(b))
            assert len(np.intersect1d(a, b)) <= bound <= min(len(a), len(b))
            assert n < 5_000 or share > 0.5 or bound < 0.919 * n
    same = np.zeros(300, np.uint64)  # all in one range
    assert near.most_shared(near.outline(same), near.outline(same)) >= 300


@pytest.mark.parametrize("segments", [4_000, 1])
def test_repeated_passages(docs, no_docs, rows, segments, monkeypatch):
    monkeypatch.setattr(repeats, "ANCHOR_SEGMENTS", segments)
    data, length = [(r[1] or "").encode() for r in rows], 400
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    expected = []
    for r, d in zip(rows, data, strict=True):
        cut = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                cut[i : i + length] = True
        expected.append((r[0], len(d), np.frombuffer(d, np.uint8)[~cut].tobytes()))
    got = repeats.without_repeats(docs, length).select("row.doc_id", "n_bytes", "kept").collect()
    assert ordered((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == ordered(expected)
    assert repeats.without_repeats(no_docs).count() == 0


def test_large_shards_are_sorted_in_pieces(monkeypatch):
    sorted_at_once, sort = [], repeats.suffix_array
    monkeypatch.setattr(repeats, "suffix_array", lambda text, depth: sorted_at_once.append(len(text)) or sort(text, depth))
    noise = np.random.default_rng(5).integers(0, 256, (800, 1_000), np.uint8)
    segments = [row.tobytes() for row in noise] + [row.tobytes()[:700] for row in noise]
    n, anchors = len(segments), list(range(800)) * 2
    columns = {"doc_id": range(n), "text_hash": [0] * n, "anchor": anchors, "part": [0] * n, "copies": [1] * n, "spread": [False] * n, "start": [0] * n, "end": map(len, segments), "bytes": segments}
    found = repeats._shard(400)(pa.table({name: list(values) for name, values in columns.items()}))
    assert max(sorted_at_once) <= repeats.SORTED_BYTES + n and len(sorted_at_once) > 1
    assert sorted(found["doc_id"].to_pylist()) == list(range(n)) and set(map(tuple, found["spans"].to_pylist())) == {(0, 700)}


def test_personal_data(docs, no_docs):
    found = {r.text: r for r in private.personal_spans(docs).select("row.text", "known", "spans").collect()}
    parts = lambda start: next([t[s.start : s.end] for s in r.spans] for t, r in found.items() if t and t.startswith(start))
    assert parts("mail") == ["a.b@c.example.org", "_x@y.zz", "10.0.0.1", "+49 (30) 1234-5678"]
    assert parts("card") == ["b@c.de", "4111 1111 1111 1111"]
    assert parts("z ticket") == ["QX-99812-7"]  # only its label shows what it is
    masked = private.masked_documents(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    texts = {r.text for r in masked.collect()}
    assert {"z ticket: <other> ok", None, ""} <= texts and not any("@mail.example" in (t or "") for t in texts)
    assert private.personal_spans(no_docs).count() == 0


def masked(spark, texts):
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    return [r.text for r in private.masked_documents(docs).orderBy("doc_id").collect()]


def test_long_values_are_masked_to_their_end(spark):
    # Made-up secrets.
    texts = [f'token = "{n:040x}" x' for n in range(1, 9)] + [f'token = "{"aB3." * 80}Z" x', f'token = "{"q" * 120}7" x']
    assert masked(spark, texts) == ['token = "<other>" x'] * len(texts)


def test_phones_and_spaced_cards_make_their_labels_known(spark):
    # Made-up phone and card numbers.
    texts = [f"tel: +1 (743) 555-38{n} x" for n in range(20, 24)] + [f"pay: {card} x" for card in ("4111 1111 1111 1111", "5500 0000 0000 0004", "6011 0000 0000 0004")]
    texts += ["tel: 743-555-3824 x", "tel: (743) 555 3825 x", "pay: 4111-2222-3333 x", "room: 743-555-3824 x"]
    assert masked(spark, texts) == ["tel: <phone> x"] * 4 + ["pay: <card> x"] * 3 + ["tel: <other> x"] * 2 + ["pay: <other> x", "room: 743-555-3824 x"]


def test_words_before_known_values_introduce_others(spark):
    # Made-up identifiers.
    texts = [f"my phone number is +1 (743) 555-38{n}." for n in range(20, 28)] + [f'{{"api_key": "{n:040x}"}}' for n in range(1, 5)]
    texts += [f"we met at the user{n}@mail.example stand, at the gate, at the door and at the end" for n in range(4)]
    texts += ["my passport number is X12345678.", '{"api_key": "9f8e7d6c5b4a"}', "seen at the B12345678 gate"]
    assert masked(spark, texts)[-3:] == ["my passport number is <other>.", '{"api_key": "<other>"}', "seen at the B12345678 gate"]


def test_fingerprints(spark):
    line = lambda n: f"Line {n} of a made-up text with some words in it.\n"
    a = "".join(map(line, range(40)))
    texts = spark.createDataFrame([(a, a), (a, a.replace("Line 7 ", "Row 7 ")), (a, "".join(map(line, range(50, 90)))), ("", ""), ("a", "b")], "a string, b string")
    prints = texts.select(*[fingerprints.fingerprint(fingerprints.paragraphs(F.col(c))).alias(c) for c in "ab"])
    same, edited, other, empty, tiny = [r[0] for r in prints.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == empty == 1.0 and other < 0.1 and tiny == 0.0 and 0.8 < edited < 1.0


@pytest.mark.parametrize("end", [". ", " "])
def test_fingerprints_of_long_texts_with_scattered_edits(spark, end):
    rng = np.random.default_rng(1)
    words = [f"{w:x}" + (end if i % 12 == 11 else " ") for i, w in enumerate(rng.integers(4096, 1 << 24, 20_000))]
    edited = [w if i % 500 else "changed " for i, w in enumerate(words)]
    texts = spark.createDataFrame([("".join(words), "".join(edited)), ("".join(words), "".join(words[:8_000]))], "a string, b string")
    prints = texts.select(*[fingerprints.fingerprint(fingerprints.paragraphs(F.col(c))).alias(c) for c in "ab"])
    scattered, part = [r[0] for r in prints.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert 0.9 < scattered < 1.0 and part == pytest.approx(0.4, abs=0.03)


def test_fingerprints_recover_hundreds_of_differing_paragraphs(spark):
    table = spark.createDataFrame([(list(range(1000)), list(range(300, 1700))), ([], list(range(500))), (list(range(40)), list(range(39)))], "a array<long>, b array<long>")
    a, b = (F.transform(c, lambda n: F.xxhash64(n)) for c in "ab")
    found = table.select(fingerprints._with_larger_tables(a, b).alias("only"), fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b)).alias("near")).collect()
    assert [tuple(r.only) for r in found] == [(300, 700), (0, 500), (1, 0)]
    assert [r.near for r in found] == pytest.approx([700 / 1700, 0, 39 / 40])


def test_edited_texts_and_likeness_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    sentences = [f"Made-up sentence {n} of some words. " for n in range(400)]
    texts = ["".join(rng.choice(sentences[k % 4 * 60 :][:160], rng.integers(0, 200))) for k in range(25)] + [None, "", "é漢😀。x"]
    parts = lambda text: {p for p in re.split(r"(?<=[.!?]\s)|(?<=[\n。！？])", text, flags=re.ASCII) if p}
    alike = lambda a, b: len(parts(a) & parts(b)) / len(parts(a) | parts(b)) if a or b else 1.0
    want = {}
    for i, text in enumerate(t or "" for t in texts):
        after = texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        want[i] = (len(text), edited, pytest.approx(alike(text, edited)), pytest.approx(alike(text, after)))
    found = fingerprints.compare_with_edit_and_next(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_chars, r.edited, r.near_edited, r.near_next) for r in found} == want


def test_next_documents(docs, no_docs, rows):
    order = {(r.doc_id, r.text_hash): (r.next_id, r.next_hash) for r in fingerprints.next_documents(docs).collect()}
    at = start = next(iter(order))
    seen = [at]
    while (at := order[at]) != start:
        seen.append(at)
    assert len(seen) == len(order) == len({(r[0], r[1]) for r in rows})
    first = seen.index(min(seen, key=lambda k: (k[0] is not None, k[0] or 0, k[1])))
    ids = [k[0] for k in seen[first:] + seen[:first]]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert fingerprints.next_documents(no_docs).count() == 0


def test_classifiers_on_held_out_labels(spark, sf_medium, docs, no_docs):
    for job, column, least in ((jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.9)):
        labels = spark.read.parquet(f"{sf_medium}/labels.parquet")
        held_out = job(spark, sf_medium).where("held_out").join(labels, "doc_id")
        assert held_out.agg(F.avg((F.col("predicted") == F.col(column)).cast("double"))).first()[0] >= least
    labels = spark.createDataFrame([], "doc_id long, label int")
    for score, model in ((quality.score, quality.train(docs, labels)), (toxicity.score, toxicity.train(docs, labels))):
        assert score(docs, model).where("score between 0 and 1").count() == docs.count() and score(no_docs, model).count() == 0


def test_toxicity_undoes_disguises():
    lexicon = toxicity.Lexicon({"idiot": 4.0, "trash": 4.0})
    weight = lambda text: lexicon.measure(lexicon.automaton(), text)[0]
    assert weight("you 1d10t!") == weight("you іdiоt") == weight("IDIOTS") == 4.0
    assert weight("the trash can is full") == weight("kidiot") == 0.0
    for disguised in ("ｉｄｉｏｔ", "ïdíôt", "𝐢𝐝𝐢𝐨𝐭", "id!ot", "i.d.i.o.t", "I-D-I-O-T!", "id\u200biot"):
        assert weight(f"you {disguised} there") == 4.0, disguised
    short = toxicity.Lexicon({"ass ": 4.0})
    found = [short.measure(short.automaton(), text)[0] for text in ("it costs 455 euros", "it costs $455", "455", "an a55", "an @ss")]
    assert found == [0, 0, 0, 4, 4]


def test_every_unlabelled_text_counts(docs, rows):
    x = quality.features(pa.array([r[1] for r in rows]))
    groups, sizes = quality.group_texts(docs, x.mean(0), x.std(0) + 1e-3)
    assert sizes.sum() == len(rows) and len(sizes) > len(rows) / 4
    assert np.allclose(sizes @ groups, x.sum(0), atol=1e-5)


def test_repeated_ids_give_one_text_to_train_on(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, "c"), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (None, 1)], "doc_id long, label int")
    assert sorted(map(tuple, quality.sample_texts(docs, labels, 10).collect())) == [("a", 1), ("c", 0)]


def test_toxicity_learns_rare_and_short_insults(spark):
    # Made-up insults: one in 30 of 3,000 toxic texts, and one of three letters.
    texts = [(i, f"word{'abcdefgh'[i % 8]} and more" + (" you zorgle" if i < 30 else " you vug" if i < 60 else " you idiot" if i < 3000 else " you vugara"), int(i < 3000)) for i in range(6000)]
    labelled = spark.createDataFrame(texts, "doc_id long, text string, label int")
    lexicon = toxicity.train(labelled.drop("label"), labelled.drop("text"))
    weight = lambda text: lexicon.measure(lexicon.automaton(), text)[0]
    assert weight("such a zorgle") > 0 and weight("what a vug") > 0 and weight("a vugara and more") == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 16))
    x[100:180] = x[0] + rng.normal(size=(80, 16)) * 0.22
    x[180:200] = x[1]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[i].n_links for i in range(300)])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum() > 0
    assert all(got[i].component_id == 1 for i in range(180, 200)) and got[1].kept and not got[180].kept
    assert all(got[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(odd)))
