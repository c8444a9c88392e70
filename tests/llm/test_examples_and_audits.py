"""Infill examples, token files and the filter audit, against plain computations of the same."""

import hashlib
import os
import re
import zlib
from functools import cache
from itertools import permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from txnflow.llm import filter_audit, infill, packing, token_files
from txnflow.llm.direct_codes import DirectCodes, encoded

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TOKENS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

# Texts made up for these tests.
LONG = " ".join(f"word{i % 97} Ünï{i % 13}\n" for i in range(9_000))
TEXTS = [
    None, "", " ", "\n\t ", "one", " one", "one ", "a b", "a  b\x0b\x0c c\r\n", "<P> is a mark already", "Zoë 你好 \U0001f600 end ",
    "SHOUTING ALL DAY", "half < P <S half", LONG, LONG + " tail", "x" * 5_000, " " * 5_000, "ab " * 4_000, "the same text", "the same text", "the same text", "50 % off | now",
]
DOCUMENTS = [(i * 7 - 20, text, ("north", "", None)[i % 3], "en", "clash") for i, text in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, source string, lang string, n long"


def documents(spark, rows=None):
    rows = [(*r[:4], 5) for r in (DOCUMENTS if rows is None else rows)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_example(doc_id, text):
    """The example's parts by splitting the whole text into tokens."""
    text = text or ""
    tokens = TOKENS.findall(text)
    h = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[8 * i : 8 * i + 8], 16) for i in range(4))
    n = len(tokens)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_split_of_the_whole_text(spark):
    rows = [(k * 1_000 + r[0], *r[1:]) for k in range(6) for r in DOCUMENTS] + [(None, "no id here", None, None, 0)] * 2
    made = infill.fill_in_middle(documents(spark, rows))
    found = sorted((tuple(r) for r in made.collect()), key=str)
    assert found == sorted(((r[0], *plain_example(r[0], r[1])) for r in rows), key=str)
    assert {r[2] for r in found} == {"plain", "spm", "psm"}
    whole = {r[0]: hashlib.sha256((r[1] or "").encode()).hexdigest() for r in rows}
    assert all(r["restored_sha256"] == whole[r["doc_id"]] for r in infill.audited(made).collect())


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab \n\té", max_size=60), st.integers(1, 9))
def test_combined_chunks_count_and_cut_like_the_whole_text(text, size):
    data = text.encode()
    usual = infill.chunk_ends
    infill.chunk_ends = lambda d: [*range(size, len(d), size), len(d)]
    try:
        tokens = infill.Tokens(data, infill.ChunkCounts())
        expected = [len(t.encode()) for t in TOKENS.findall(text)]
        assert tokens.count == len(expected)
        assert [tokens.end_of(k) for k in range(len(expected) + 1)] == [sum(expected[:k]) for k in range(len(expected) + 1)]
    finally:
        infill.chunk_ends = usual


def test_shared_passages_share_chunks():
    passage = LONG[:40_000].encode()
    cut = [np.diff([0, *infill.chunk_ends(start + passage)]) for start in (b"", b"another beginning ")]
    assert list(cut[0][5:]) == list(cut[1][-len(cut[0]) + 5 :])


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=1_500), st.data())
def test_codes_give_any_number(numbers, data):
    codes = DirectCodes(encoded(np.array(numbers, np.uint32)))
    assert len(codes) == len(numbers)
    a = data.draw(st.integers(0, len(numbers)))
    b = data.draw(st.integers(a, len(numbers)))
    assert codes.between(a, b).tolist() == numbers[a:b]
    if a < len(numbers):
        assert codes[a] == numbers[a]


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80) | st.text(alphabet="ab 'ts\n\té1.,\u3000<|", max_size=80))
def test_words_one_by_one_give_the_tokenizers_ids(text):
    folder = os.environ["TOKENIZER_DIR"]
    words = vocabulary(folder)
    expected = words.tokenizer.encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, words)[:-1].tolist() == expected


@cache
def vocabulary(folder):
    return packing.WordTokens(folder)


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    rows = [*DOCUMENTS, (None, "no id", None, None, 0), DOCUMENTS[4]]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]) for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    expected, start = [], 0
    for doc_id, one in ids:
        expected.append((doc_id, start, len(one), zlib.crc32(np.array(one, "<u4").tobytes())))
        start += len(one)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, rows), path, file_tokens=3_000)
    assert sorted(map(tuple, token_files.read_token_files(spark, path).collect()), key=lambda r: r[1]) == expected

    files = [token_files.TokenFile(p.read_bytes()) for p in (tmp_path / "tokens").glob("part-*")]
    assert len(files) > 3
    held = next(f for f in files if DOCUMENTS[13][0] in f.doc_ids)
    number = held.doc_ids.tolist().index(DOCUMENTS[13][0])
    assert held.token(number, 12_345) == dict(ids)[DOCUMENTS[13][0]][12_345]


def plain_audit(rows, labels):
    """Each order's filters applied one after another to lists of documents."""
    fails = {}
    for i, (doc_id, text, *_) in enumerate(rows):
        text = text or ""
        words = WORDS.findall(text)
        copy = any(t == text for d, t in ((r[0], r[1] or "") for r in rows) if d is not None and (doc_id is None or d < doc_id))
        fails[i] = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": copy,
        }
    out = {}
    for part in {r[2] or "" for r in rows}:
        members = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        totals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                totals[f] += len(gone)
                marks = [labels.get(rows[i][0], (0, 0)) for i in gone]
                unique = sum(fails[i][f] and sum(fails[i].values()) == 1 for i in members)
                failing = sum(fails[i][f] for i in members)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), unique, sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks), f]
        for key, values in out.items():
            if key[0] == part:
                values[-1] = totals[values[-1]]
    return out


def test_filter_audit_equals_applying_every_order(spark):
    prose = " ".join(f"plain{i}" for i in range(60))
    rows = [*DOCUMENTS, (None, "the same text", "north", None, 0), (500, prose, "north", None, 0), (501, prose, None, None, 0), (500, prose, "north", None, 0)]
    labels = {r[0]: (i % 2, i % 3 == 0) for i, r in enumerate(rows) if r[0] is not None and i % 4}
    marked = spark.createDataFrame([(d, int(g), int(t)) for d, (g, t) in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(filter_audit.filter_outcomes(documents(spark, rows), marked)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == plain_audit(rows, labels)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert infill.audited(infill.fill_in_middle(none)).collect() == []
    assert token_files.token_files(none).collect() == []
    assert filter_audit.filter_interactions(filter_audit.filter_outcomes(none, labels)).collect() == []
