"""The text operators on small made-up documents, against plain Python."""

import base64
import hashlib
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cafebook.llm import (batches, decontamination, fingerprint, jaccard, language, packing, personal,
                          quality, repeats, secrets, sharding)

SCHEMA = "doc_id long, text string, n_words string, listed int"
WORDS = [f"word{i}" for i in range(400)]


def made(rng, n):
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank and long texts, copies, near copies, repeated rows and
    ids, a row without id, and columns named like some that the operators add."""
    rng = np.random.default_rng(3)
    base, shared = made(rng, 300), made(rng, 90)
    near = base.split()
    near[150] = "changed"
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, base), (5, base), (6, " ".join(near)), (7, "One two."),
            (8, made(rng, 200) + " " + shared), (9, shared + " é😀 " + made(rng, 100)), (9, made(rng, 50)),
            (10, made(rng, 30000)), (7, "One two."), (None, made(rng, 120)), (11, "a" * 5000)]
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_rows_of_a_frequent_key_stay_spread(spark, monkeypatch):
    monkeypatch.setattr(batches, "FREQUENT_KEYS", 2)
    rows = spark.range(4000, numPartitions=4).selectExpr("id", "if(id % 2 = 0, 0, id % 1000) as gram")
    counts = rows.groupBy("gram").count().where("gram % 3 = 0")
    kept = batches.keep_counted(rows, ["gram"], counts)
    assert kept.columns == ["id", "gram"]
    assert sorted(r["id"] for r in kept.collect()) == [
        i for i in range(4000) if i % 2 == 0 or i % 1000 % 3 == 0]
    task = F.spark_partition_id().alias("task")
    assert kept.where("gram = 0").groupBy(task).count().agg(F.max("count")).first()[0] <= 500


def test_repeats_equal_brute_force(docs, empty):
    data = [(i, t.encode()) for i, t in texts(docs)]
    seen = {}
    for _, b in data:
        for i in range(len(b) - 399):
            seen[b[i:i + 400]] = seen.get(b[i:i + 400], 0) + 1
    want = []
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - 399):
            if seen[b[at:at + 400]] > 1:
                gone[at:at + 400] = True
        want.append((i, len(b), int(gone.sum()), bytes(np.frombuffer(b, np.uint8)[~gone])))
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert repeats.remove_repeats(empty).count() == 0


def test_near_duplicates_group_and_odd_rows_stay_alone(docs, empty):
    got = {(r["doc_id"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect()}
    assert got == {(i, i) for i in (1, 2, 3, 4, 7, 8, 9, 10, 11)} | {(5, 4), (6, 4), (None, None)}
    assert jaccard.near_duplicates(empty).count() == 0
    kept = [r["doc_id"] for r in jaccard.keep_first_of_groups(docs).collect()]
    assert sorted(kept, key=str) == sorted([1, 2, 3, 4, 7, 8, 9, 9, 10, 11, None], key=str)


def test_bucket_rule_finds_every_similar_pair():
    rng, buckets = np.random.default_rng(5), jaccard.Buckets(80)
    for size in [*range(1, 40), 150, 700]:
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        most = len(a) * 20 // 100
        b = np.unique(a[most:])  # as many n-grams removed as the bound allows
        assert set(buckets.signatures(a)) & set(buckets.signatures(b))


def test_contamination_marks_words_of_windows(spark, docs, empty):
    item = " ".join(texts(docs)[7][1].upper().split()[5:18])
    bench = spark.createDataFrame([("a", item), ("b", "ONE, two"), ("c", None), ("d", "!")], "item_id string, text string")
    found = {(r["doc_id"], r["n_hit"], tuple(r["items"])) for r in
             decontamination.find_contamination(docs, bench).where("n_hit > 0").collect()}
    assert found == {(8, 13, ("a",)), (7, 2, ("b",))}
    assert decontamination.remove_contaminated(docs, bench).columns[:2] == ["doc_id", "text"]
    assert decontamination.find_contamination(empty, bench).count() == 0


def test_shards_are_even_and_slots_gapless(docs, empty):
    rows = sharding.shard_documents(docs, shards=3).collect()
    assert len(rows) == docs.count()
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty, shards=3).count() == 0


def test_shards_are_even_when_one_text_is_everywhere(spark):
    for ids in (range(3000), [None] * 1500 + [7] * 1500):
        rows = sharding.shard_documents(spark.createDataFrame([(i, "the same text") for i in ids], SCHEMA.split(", n_")[0]),
                                        shards=10).collect()
        assert len(rows) == 3000
        sizes = [sum(r["size"] for r in rows if r["shard"] == shard) for shard in range(10)]
        assert max(sizes) - min(sizes) <= 0.01 * max(sizes)
        slots = {(r["shard"], r["slot"]) for r in rows}
        assert len(slots) == 3000 and max(slot for _, slot in slots) < 310


def test_packing_keeps_every_token_and_pads_one_sequence(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, ranks, length=64).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(r["ids"]) // 4))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    filled = [sum(n for _, n in pieces) for pieces in sequences.values()]
    assert max(filled) <= 64 and sum(n < 64 for n in filled) <= 1
    want = {}
    for doc_id, text in texts(docs):
        ids = [*whole.encode(text, add_special_tokens=False).ids, 0]
        want.setdefault(doc_id, []).append((len(ids), np.array(ids, "<u4").tobytes()))
    for doc_id, documents in want.items():
        pieces = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == doc_id)
        assert sum(len(x) for _, x in pieces) == sum(len(x) for _, x in documents)
        if len(documents) == 1:
            assert b"".join(x for _, x in pieces) == documents[0][1]
    assert packing.pack_documents(empty, ranks).count() == 0


def test_editing_a_slot_map_moves_little():
    sums = [(i, 100 + i % 7, 1) for i in range(500)]
    first = sharding.edit_map(sums, 8)
    grown = [(s, n + (200 if s == 3 else 0), r) for s, n, r in sums]
    second = sharding.edit_map(grown, 8, first)
    assert sum(first[s] != second[s] for s in first) < 10


def test_hilbert_neighbours_are_adjacent():
    cells = np.array(np.meshgrid(*[np.arange(4)] * 4)).reshape(4, -1).T
    key = packing.hilbert_key(cells, 2)
    assert sorted(key) == list(range(256))
    assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(1) == 1).all()


def test_spans_of_secrets_and_personal_data(spark, docs, empty):
    # Made-up credentials and addresses.
    token = "eyJhbGciOiJIUzI1NiJ9.eyJhIjoxfQ.c2ln"
    rows = [(1, f"é password: hunter22x {token}"), (2, "mail a.b@example.org or +1 (555) 555-0100"), (3, None)]
    d = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]]
             for r in secrets.find_secrets(d, ["doc_id"]).collect()}
    assert found == {1: [("assign", 2, 21), ("token", 22, 22 + len(token))], 2: [], 3: []}
    spans = d.select("text", personal.strict_spans(F.coalesce("text", F.lit(""))).alias("s"))
    masked = [r[0] for r in spans.select(personal.mask(F.col("text"), F.col("s"))).collect()]
    assert masked[1:] == ["mail [EMAIL] or [PHONE]", None]
    assert personal.find_personal_data(docs, personal.CandidateJudge(docs)).count() == docs.count()
    assert personal.find_personal_data(empty, personal.CandidateJudge(empty)).count() == 0


def encoded(tag, *parts):
    """A DER element that holds the parts."""
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_private_keys_are_secrets_and_public_ones_are_not():
    # Made-up numbers in the form of keys.
    number = lambda n: encoded(2, bytes(range(1, n)))
    name = encoded(0x30, encoded(6, b"\x2a\x86\x48"))
    zero, octets = encoded(2, b"\0"), encoded(4, bytes(40))
    private = [encoded(0x30, zero, *[number(40)] * 8), encoded(0x30, zero, name, octets),
               encoded(0x30, encoded(2, b"\1"), octets), encoded(0x30, name, octets), b"openssh-key-v1\0" + bytes(60)]
    field = lambda b: len(b).to_bytes(4, "big") + b
    public = [encoded(0x30, number(100), number(3)), encoded(0x30, name, encoded(3, bytes(60))),
              field(b"ssh-rsa") + field(b"\1\0\1") + field(bytes(90)), encoded(0x30, octets, octets), bytes(80)]
    for keys, secret in ((private, True), (public, False)):
        assert [secrets.confirmed("key", base64.b64encode(k).decode()) for k in keys] == [secret] * len(keys)


def test_long_runs_take_time_in_proportion(spark):
    # Made-up numbers and token-like runs; the square of their count would take many minutes.
    rows = [(1, "eyJ" * 350_000), (2, "eyJ." * 250_000), (3, "call +1 555 555 0100, " * 30_000)]
    d = spark.createDataFrame(rows, "doc_id long, text string")
    started = time.monotonic()
    assert secrets.find_secrets(d, ["doc_id"]).where("size(secrets) > 0").count() == 0
    found = d.withColumn("s", personal.strict_spans(F.col("text")))
    masked = found.select("doc_id", personal.mask(F.col("text"), F.col("s")).alias("text")).collect()
    assert {r["doc_id"]: r["text"] for r in masked} == {**dict(rows), 3: "call [PHONE], " * 30_000}
    assert time.monotonic() - started < 60


def test_network_addresses_with_zero_parts(spark):
    # Made-up addresses.
    real = ["10.0.0.1", "0.0.0.0", "001.2.3.4", "127.0.0.1", "192.168.000.012", "255.255.255.255"]
    other = ["256.0.0.1", "10.0.0.0256", "1.2.3", "1.2.3.4.5.6.7.999", "0.0.0.1000"]
    d = spark.createDataFrame([(t,) for t in real + other], "text string")
    found = {r[0]: [(s["kind"], s["start"], s["end"]) for s in r[1]]
             for r in d.select("text", personal.strict_spans(F.col("text"))).collect()}
    assert {t: found[t] for t in real} == {t: [("ip", 0, len(t))] for t in real}
    assert [found[t] for t in other] == [[], [], [], [("ip", 0, 7)], []]


def test_personal_data_in_other_spellings(spark):
    # Made-up addresses and numbers; most are spelled loosely.
    rng = np.random.default_rng(2)
    loose = ["ann.lee at mail dot example dot org", "bob [at] example [dot] com", "(555) 555-0142", "555-555-0199"]
    other = ["2023-11-04", "04.11.2023", "3.400.000", "1985-1991", "meet at noon. then"]
    rows = [f"{made(rng, 5)} is +1 (555) 555-01{i % 90 + 10} {made(rng, 5)} u{i}@mail.example.org" for i in range(60)]
    rows += [f"{made(rng, 5)} @ so {x}" for x in (loose + other) * 30]
    d = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    masked = [r["text"] for r in personal.mask_personal_data(d, personal.CandidateJudge(d)).orderBy("doc_id").collect()]
    ends = [t.split(" so ")[1] for t in masked[60:69]]
    assert ends == ["[CONTACT]", "[CONTACT]", "[NUMBER]", "[NUMBER]", *other]


def test_fingerprints_of_successors(docs, empty):
    rows = fingerprint.compare_with_successors(docs).collect()
    assert len(rows) == docs.count()
    roots = {}
    for r in rows:
        roots.setdefault(r["doc_id"], set()).add(r["fingerprint"])
    assert roots[4] == roots[5] != roots[6]
    first = next(r for r in rows if r["doc_id"] == 4)
    text = dict(texts(docs))[4]
    edited = text[:len(text) - len(text) // 4] + text[:len(text) // 4]
    assert first["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and first["near_next"] == 1
    assert fingerprint.compare_with_successors(empty).count() == 0


def test_cuts_of_one_text_are_alike_at_any_length():
    text = made(np.random.default_rng(5), 3000)
    for n in (40, 300, 511, 512, 513, 2000, 20000):
        a, b = fingerprint.fingerprint(text[:n + 2]), fingerprint.fingerprint(text[:n])
        assert fingerprint.likeness(a, b) > 0.7, n
    a, b = fingerprint.fingerprint("a b a a "), fingerprint.fingerprint("a a c a ")
    assert fingerprint.likeness(a, b) == 0.75


def test_stages_keep_columns_named_like_their_own(spark, docs):
    names = ["listed", "items", "hits", "spans", "proposed", "strict", "lang_pred", "score", "has_letter", "a.b"]
    rows = docs.select("doc_id", "text", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names],
                       F.length("text").alias("n_chars"))
    trees = language.train(rows.withColumn("lang", F.lit("xx")))
    bench = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    dropped = {"language": {1, 2, 3}, "near": {5, 6}, "benchmark": {7}, "personal": set()}
    for stage, kept in {
            "language": language.keep_determined(rows, trees), "near": jaccard.keep_first_of_groups(rows),
            "benchmark": decontamination.remove_contaminated(rows, bench),
            "personal": personal.mask_personal_data(rows, personal.CandidateJudge(rows))}.items():
        assert kept.dtypes == rows.dtypes, stage
        found = kept.collect()
        assert {r["doc_id"] for r in found} == {*range(1, 12), None} - dropped[stage], stage
        assert all(r[n] == (f"{n}{r['doc_id']}" if r["doc_id"] else None) for r in found for n in names), stage


def test_texts_cut_in_long_white_space_have_the_same_tokens(monkeypatch):
    folder, rng = os.environ["TOKENIZER_DIR"], np.random.default_rng(1)
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        tokenizer = packing.load_tokenizer(file.read())
    long = "x" + " " * 600_000 + "word" + "\n" * 600_000
    assert tokenizer.decode(packing.encode(tokenizer, long)) == long
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    monkeypatch.setattr(packing, "LONG_TEXT", 0)
    parts = [" ", "\n", "a", "b1", "!", "'s", " " * 1003, "\n" * 1001, "\x1c", "\u3000", "é", "<|endoftext|>"]
    for _ in range(500):
        text = "".join(rng.choice(parts, rng.integers(12)))
        assert packing.encode(tokenizer, text) == whole.encode(text, add_special_tokens=False).ids


def test_language_and_quality_on_held_out_text(spark, docs):
    rng = np.random.default_rng(1)
    kinds = {"xx": "the of and in to is".split(), "yy": "der die und das ist zu".split()}
    rows = [(i, lang, " ".join(rng.choice(words, 40))) for i, (lang, words) in enumerate([*kinds.items()] * 60)]
    known = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    trees = language.train(known.where("doc_id < 80"))
    got = language.identify(known.where("doc_id >= 80"), trees, ["lang"])
    assert got.where("lang != lang_pred").count() == 0
    odd = language.identify(docs, trees, ["doc_id"]).where("doc_id < 4").collect()
    assert {r["lang_pred"] for r in odd} == {"und"}
    labels = known.selectExpr("doc_id", "int(lang = 'xx') as quality")
    scorer = quality.train(known.where("doc_id < 80"), labels)
    scored = quality.score_quality(known.where("doc_id >= 80"), scorer, ["lang"])
    assert scored.where("predicted != int(lang = 'xx')").count() == 0


def test_without_labelled_text_no_language_is_told_and_none_dropped(spark, docs, empty):
    for labelled in (empty.withColumn("lang", F.lit("xx")), docs.withColumn("lang", F.lit(None).cast("string"))):
        trees = language.train(labelled)
        told = language.identify(docs, trees, ["doc_id"])
        assert {(r["lang_pred"], r["score"]) for r in told.collect()} == {("und", 0.0)}
        assert told.count() == docs.count()
        kept = language.keep_determined(docs, trees)
        assert kept.dtypes == docs.dtypes
        assert {r["doc_id"] for r in kept.collect()} == {*range(4, 12), None}


def test_words_match_the_pattern():
    import pyarrow as pa
    text = "A b\x0bc  D\n　é"
    sets = jaccard.Shingler(1).sets(pa.array([text, None]))
    assert len(sets[0]) == len(set(re.findall(r"[^\x20\x09-\x0D]+", text))) and not len(sets[1])
