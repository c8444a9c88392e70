"""Operators on documents against plain versions, on small texts made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from txnflow.llm import exact_dedup, fuse_filter, jaccard, language_model, licences, mixing, packing, repeated_text, toxicity
from txnflow.llm.bin_completion import bins, pack
from txnflow.llm.licence_texts import LICENCES

SCHEMA = "doc_id long, text string, source string, copies int, hash_bucket string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts():
    """Odd texts: null, empty, blank, one word, very long, exact and near copies, shared passages."""
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["ba", "Co", "dé", "fu", "gi", "HO", "ju", "ka", "lo", "mé"]) + rng.choice("xyzwv") + str(rng.randrange(30)) for _ in range(n))
    base, shared = say(150), say(60)
    near = base.split()
    near[70] = "changed"
    out = [None, "", "  \n", "one", "One", "a b c", base, base, base, " ".join(near), say(30) + " " + shared, shared + "\n" + say(40), say(20_000), "x" * 1500, "x" * 1500]
    return out + [say(rng.randrange(5, 200)) for _ in range(40)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), start=10))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, [None, "b", "a"][i % 3], 7, "clash") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(documents, nothing, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(documents).collect()} == want
    assert exact_dedup.exact_duplicates(nothing).count() == 0


@pytest.mark.parametrize("size", [0, 1, 50, 20_000])
def test_filter_knows_all_its_keys(size):
    keys = np.random.default_rng(size).integers(0, 2**63, 2 * size, dtype=np.uint64)
    stored = fuse_filter.build(keys[:size])
    assert fuse_filter.maybe_contains(stored, keys[:size]).all()
    assert fuse_filter.maybe_contains(stored, keys[size:]).mean() < 0.02 if size > 1000 else True


@pytest.mark.parametrize("words,similarity", [(4, (85, 100)), (5, (80, 100)), (2, (50, 100))])
def test_similar_documents(documents, texts, words, similarity):
    def shingles(text):
        found = WORD.findall((text or "").translate(LOWER))
        return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for i, j in combinations(sets, 2):
        both = len(sets[i] & sets[j])
        if both and similarity[1] * both >= similarity[0] * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    want = {(i, len(sets[i]), group[i]) for i in sets}
    assert {tuple(r) for r in jaccard.similar_documents(documents, words, similarity).collect()} == want


def test_similar_documents_of_empty_table(nothing):
    assert jaccard.similar_documents(nothing).count() == 0


def test_long_texts_with_a_common_half_are_not_sent_to_be_compared(spark, monkeypatch):
    """They share many signatures, but differ far too much. Only the two near copies are compared shingle by shingle."""
    half = " ".join(f"common{i}" for i in range(2000))
    rows = [(i, half + "".join(f" own{i}at{k}" for k in range(2000)), "", 1, "") for i in range(12)]
    rows.append((12, rows[11][1] + " changed", "", 1, ""))
    written, usual = [], jaccard.stored
    monkeypatch.setattr(jaccard, "stored", lambda df, name: written.append((name, usual(df, name))) or written[-1][1])
    found = {r["doc_id"]: r["component_id"] for r in jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: min(i, 11) for i in range(13)}
    assert next(df.count() for name, df in written if name == "meetings") > 100
    assert sum(df.count() for name, df in written if name == "compared-sets") == 2


@pytest.mark.parametrize("similarity", [(80, 100), (30, 100)])
def test_sketches_never_rule_out_similar_sets(similarity):
    rng = np.random.default_rng(5)
    sets = [rng.integers(0, 2**64, n, dtype=np.uint64) for n in (1, 3, 40, 900, 5000)]
    sets = [np.unique(np.concatenate([s[: len(s) * keep // 100], rng.integers(0, 2**64, more, dtype=np.uint64)])) for s in sets for keep in (100, 90, 60, 30) for more in (1, len(s) // 9)]
    x, y = np.triu_indices(len(sets), 1)
    sketches = jaccard.Sketches([jaccard.odd_ranges(s) for s in sets], np.array(list(map(len, sets))), similarity)
    both = np.array([len(np.intersect1d(sets[a], sets[b])) for a, b in zip(x, y)])
    union = sketches.sizes[x] + sketches.sizes[y] - both
    similar = similarity[1] * both >= similarity[0] * union
    assert similar.any() and sketches.may_be_similar(x, y)[similar].all() and not sketches.may_be_similar(x, y).all()


def test_a_common_signature_is_dealt_to_many_tasks(spark):
    placed = spark.range(6000).selectExpr("named_struct('part', 1, 'key', 5L) signature", "id set_id", "id % 2 component_id", "6000L members", "0L one")
    tasks = [r["count"] for r in jaccard.dealt_out(placed, 32).groupBy("task").count().collect()]
    assert len(tasks) > 16 and max(tasks) < 0.2 * sum(tasks)


def test_repeated_passages(documents, nothing, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    want = set()
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        want.add((i, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in repeated_text.without_repeats(documents).collect()} == want
    assert repeated_text.without_repeats(nothing).count() == 0


def test_language_scores(documents, nothing, texts):
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total = sum(counts.values())
    found = {r["doc_id"]: r for r in language_model.scored_documents(documents).collect()}
    assert found.keys() == tokens.keys()
    for i, ws in tokens.items():
        row, base = found[i], sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert row["base_score"] == pytest.approx(base) and -1e9 < row["score"] < 0
    assert language_model.scored_documents(nothing).count() == 0


def test_keys_are_dealt_into_more_parts_for_more_blocks(spark):
    """Otherwise what one task holds at once would grow with the corpus."""
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert language_model.key_parts(spark.range(3)) == least
    assert language_model.key_parts(spark.range(1000 * least)) == 250 * least


def test_mix_comes_near_its_targets(spark, nothing):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randrange(0, 60)), rng.choice([None, "a", "b", "c", "c", "c", "c"]), 1, "") for i in range(800)]
    rows[0] = (0, None, "a", 1, "")
    found = mixing.mixed_sizes(spark.createDataFrame(rows, SCHEMA)).collect()
    again = mixing.mixed_sizes(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert sorted(found) == sorted(again) and len(found) == 800
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    taken = Counter()
    for r in found:
        taken[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(words - target) <= 30 for (_, target), words in taken.items())
    assert sum(target for _, target in taken) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert mixing.mixed_sizes(nothing).count() == 0


def test_packing_places_every_token_once(documents, nothing, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.packed(documents).collect()
    sequences = {}
    for r in rows:
        ids = np.array([*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(placed)]).tolist()]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 1024
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 1024) + 1
    assert packing.packed(nothing).count() == 0


@pytest.mark.parametrize("text", ["a  b", " a ", "a \n b", "x<|endoftext|> y", "", "é 　y", "don't 12 3a"])
def test_words_have_the_ids_of_the_whole_text(text):
    words = packing.WordTokens(os.environ["TOKENIZER_DIR"])
    assert packing.token_ids(text, words).tolist() == [*words.tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_bin_completion_finds_the_fewest_bins():
    rng = random.Random(2)
    for _ in range(30):
        sizes = sorted((rng.randint(2, 10) for _ in range(7)), reverse=True)

        def fewest(left, rooms):
            if not left:
                return len(rooms)
            options = [fewest(left[1:], [*rooms[:i], r - left[0], *rooms[i + 1 :]]) for i, r in enumerate(rooms) if r >= left[0]]
            return min([*options, fewest(left[1:], [*rooms, 10 - left[0]])])

        assert bins(pack(Counter(sizes), 10)) == fewest(sizes, [])


def test_licences(spark, nothing):
    changed = LICENCES["MIT"].replace("free of charge", "without any charge")
    rows = [(1, "intro " + LICENCES["BSD"] + " end", "", 1, ""), (2, changed, "", 1, ""), (3, None, "", 1, ""), (4, "no licence here", "", 1, "")]
    found = licences.licence_matches(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["doc_id"], r["licence"]) for r in found] == [(1, "BSD"), (2, "MIT")]
    assert (found[0]["coverage"], found[0]["start"], found[0]["end"]) == (1.0, 6, 6 + len(LICENCES["BSD"]))
    assert 0.9 < found[1]["coverage"] < 1 and len(found[1]["spans"]) == 2
    assert licences.licence_matches(nothing).count() == 0


def test_toxicity_knows_unseen_misspellings(spark, nothing):
    # Insults and syllables made up for this test.
    rng = random.Random(4)
    plain = lambda n: [rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(n)]
    rows, labels = [], []
    for i in range(600):
        words = plain(rng.randrange(20, 120))
        if i % 3 == 0:
            words[5:5] = ["grumbfool" + rng.choice(["", "s", "ish", "y"])]
        rows.append((i, " ".join(words), "", 1, ""))
        labels.append((i, i % 3 == 0))
    rows += [(1000, " ".join([*plain(80), "grumbfoool", *plain(80)]), "", 1, ""), (1001, " ".join(plain(160)), "", 1, ""), (1002, None, "", 1, ""), (1003, "", "", 1, "")]
    known = spark.createDataFrame([(i, int(t)) for i, t in labels], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.toxicity(spark.createDataFrame(rows, SCHEMA), known).collect()}
    assert (found[1000]["predicted"], found[1001]["predicted"]) == (1, 0)
    assert found[1002]["score"] == found[1003]["score"] and 0 <= found[1002]["score"] <= 1
    held_out = [i for i, _ in labels if found[i]["held_out"]]
    assert np.mean([found[i]["predicted"] == (i % 3 == 0) for i in held_out]) > 0.95
    assert toxicity.toxicity(nothing, known).count() == 0


@pytest.mark.parametrize("pairs_per_set", [0, 2])
def test_texts_just_below_the_limit_make_no_pairs(spark, monkeypatch, pairs_per_set):
    """Near copies that are hardly too different: groups equal brute force, and no task returns more rows than it reads."""
    rng = random.Random(8)
    base = [f"word{i}" for i in range(100)]
    rows = []
    for i in range(300):
        words = list(base)
        for at in rng.sample(range(2, 98), 1 if i % 9 == 0 else 2):
            words[at] = f"own{i}at{at}"
        rows.append((i, " ".join(words), "", 1, ""))
    written = {}
    usual = jaccard.stored
    monkeypatch.setattr(jaccard, "PAIRS_PER_SET", pairs_per_set)
    monkeypatch.setattr(jaccard, "stored", lambda df, name: written.setdefault(f"{name} {len(written)}", usual(df, name)))
    found = {r["doc_id"]: r["component_id"] for r in jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    sets = [{tuple(r[1].split()[k : k + 5]) for k in range(96)} for r in rows]
    group = list(range(300))
    for a, b in combinations(range(300), 2):
        both = len(sets[a] & sets[b])
        if group[a] != group[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert found == dict(enumerate(group)) and 1 < len(set(group)) < 300
    sizes = [(name.split()[0], df.count()) for name, df in written.items()]
    returned, blocks = (next(n for name, n in sizes if name == wanted) for wanted in ("possible-pairs", "signature-blocks"))
    assert next(n for name, n in sizes if name == "connecting") < returned < blocks


@pytest.mark.parametrize("similarity", [(80, 100), (85, 100)])
def test_sets_have_fewer_signatures_than_shingles(similarity):
    """Signatures are what is sent between tasks, for every set. Similar sets still share one."""
    rng = np.random.default_rng(7)
    sizes, sent = (60, 200, 450, 900, 3000), 0
    for size in sizes:
        shingles = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        changed = size * (similarity[1] - similarity[0]) // (2 * similarity[1])
        near = np.unique(np.concatenate([shingles[changed:], rng.integers(0, 2**64, changed, dtype=np.uint64)]))
        signed = jaccard.signatures(shingles, similarity)
        sent += len(signed)
        assert len(np.intersect1d(signed, jaccard.signatures(near, similarity)))
    assert sent < 0.75 * sum(sizes)
