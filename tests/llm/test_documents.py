"""Document operators against brute force on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlift.llm.credentials import find_credentials, mask_credentials, span_text
from ledgerlift.llm.encoding import WordEncoder, default_tokenizer
from ledgerlift.llm.entropy import decode_block, decode_part, encode_block, frequency_table, slot_symbols, table_from_bytes
from ledgerlift.llm.exact_copies import exact_copies
from ledgerlift.llm.fuse_filter import build, contains
from ledgerlift.llm.languages import fit_languages, identify_languages
from ledgerlift.llm.near_copies import HALVES, half_keys, near_copies
from ledgerlift.llm.packing import pack, pack_documents
from ledgerlift.llm.token_files import read_tokens, write_tokens
from ledgerlift.llm.word_table import decode_documents, encode_documents

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
SCHEMA = "doc_id long, text string, lang string, row long, entry string"
random.seed(5)
LONG = " ".join(random.choice("abcdefghij") + str(i) for i in range(6000))
TEXTS = [None, "", " \t\n", "one two", "One\ttwo ", "a b c d e f g h i j k l m n o p", "12 34 !!", LONG, LONG + " end",
         LONG.replace(" ", "\n"), "two  spaces \n\n and <|endoftext|> marks", "Ein Σ Text é́", "x" * 5000, LONG]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "en", 7, "clash") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in enumerate(TEXTS)}
    rows = exact_copies(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        equal = [i for i in plain if plain[i] == plain[r.doc_id]]
        keep = min(equal, key=lambda i: (-len(TEXTS[i] or ""), i))
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(equal), keep == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    assert exact_copies(empty).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 50, 5000])
def test_fuse_filter_holds_its_keys_and_few_others(size):
    keys, others = np.random.default_rng(size).integers(0, 1 << 63, (2, max(size, 20_000)), np.uint64)
    fuse = build(keys[:size])
    assert contains(fuse, keys[:size]).all() and contains(fuse, others).mean() < 0.01


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_groups(texts):
    """Per text the size of its set and the first text that it is connected with."""
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_near_copies(docs, empty):
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs).collect()} == near_groups(TEXTS)
    assert near_copies(empty).count() == 0


def test_near_copies_in_families_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("ledgerlift.llm.near_copies.FAMILY_BLOCK", 5)
    monkeypatch.setattr("ledgerlift.llm.near_copies.SHARED_MEMBERS", 1)
    words = LONG.split()
    # Two chains, in which only close neighbours are alike, and copies of one text with a word changed.
    texts = [" ".join(words[start + 3 * i:start + 3 * i + 120]) for start in (0, 500) for i in range(20)]
    texts += [" ".join([*words[900:900 + 5 * i], "other", *words[901 + 5 * i:1100]]) for i in range(30)]
    random.Random(3).shuffle(texts)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = near_groups(texts)
    assert sum(kept for _, _, kept in expected.values()) == 3
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(table).collect()} == expected


def test_near_copies_of_long_texts_meet_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr("ledgerlift.llm.near_copies.BLOCK_SHINGLES", 250)
    words = LONG.split()
    texts = [" ".join(words[i:i + 100]) for i in (0, 2, 4, 6, 8, 900, 902, 1500)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(table).collect()} == near_groups(texts)


def test_few_pairs_share_no_table_at_80_percent():
    # 90 shingles each, 80 of them in both.
    drawn = np.random.default_rng(8).integers(0, 1 << 63, (10_000, 100), np.uint64)
    keys = half_keys([np.sort(row[part]) for row in drawn for part in (slice(0, 90), slice(10, 100))])
    alike = keys[::2] == keys[1::2]
    assert np.sum(~(alike[:, :HALVES].any(axis=1) & alike[:, HALVES:].any(axis=1))) <= 12


def test_languages_of_held_out_texts(spark, docs, empty):
    syllables = {"aa": "lo mi ra te", "bb": "chk zwo rft pü"}
    rows = [(i, "".join(random.choice(s.split()) + random.choice(["", " "]) for _ in range(80)), lang)
            for i in range(150) for lang, s in syllables.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(table.where("doc_id < 100"))
    held_out = identify_languages(table.where("doc_id >= 100"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.95
    odd = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all((odd[i].lang_pred, odd[i].score) == ("und", 0) for i in (0, 1, 2, 6))
    assert all(0 <= r.score <= 1 for r in odd.values()) and len(odd) == len(TEXTS)
    assert fit_languages(empty) is None and identify_languages(docs, None).where("lang_pred = 'und'").count() == len(TEXTS)


def test_copies_do_not_fill_the_language_sample(spark):
    texts = {"aa": "lo mi ra te " * 9, "bb": "chk zwo rft pü " * 9}
    for lang, other in (("aa", "bb"), ("bb", "aa")):
        table = spark.createDataFrame([(texts[lang], lang)] * 20 + [(texts[other], other)], "text string, lang string")
        assert fit_languages(table, most=2).labels == ["aa", "bb"]


def test_credentials(spark, empty):
    weak = "aB3/" * 10
    texts = ["token: token: abcdefgh", 'é😀 API_KEY = "abc123" ' + "f" * 24, f"AKIA{'A1' * 8} and {weak} at https://x.example", weak, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r[0]: r[1:] for r in find_credentials(docs).select("doc_id", span_text("base"), span_text("spans")).collect()}
    assert found[0] == ("", "") and found[3] == ("", "") and found[4] == ("", "")
    assert found[1][0] == "assign:3:20,hex:22:46"
    assert found[2] == ("access:0:20", "access:0:20,key:25:65,endpoint:69:86")
    masked = {r.doc_id: r.text for r in mask_credentials(docs).collect()}
    assert masked[2] == "[access] and [key] at [endpoint]" and masked[3] == weak and masked[4] is None
    assert mask_credentials(empty).count() == 0


def test_credentials_at_the_edge_of_the_scope(spark):
    # Keys, identifiers and the password are made up for this test.
    key, access = "aB3/" * 10, "AKIA" + "A1" * 8
    texts, expected = [], []
    for before in (0, 350, 390, 399):
        for gap in (380, 399, 400, 401):
            for first, second in ((key, access), (access, key)):
                texts.append(" " * before + first + " " * gap + second)
                spans = [("key" if part == key else "access", at, at + len(part))
                         for part, at in ((first, before), (second, before + len(first) + gap))]
                expected.append(",".join(f"{kind}:{a}:{b}" for kind, a, b in spans if kind == "access" or gap <= 400))
    address = "https://x.example/" + "a/" * 441
    texts.append(f"{address} and password: abcdefgh")
    expected.append("endpoint:0:900,assign:905:923")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_credentials(docs).select("doc_id", span_text("spans").alias("spans")).collect()}
    assert [found[i] for i in range(len(texts))] == expected


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encoder_agrees_with_the_library(name):
    source = default_tokenizer(name)
    letters = " \n\t'sdtabZé12.,!<|> ́\x1c\xa0Σ"
    texts = [t or "" for t in TEXTS] + ["".join(random.choices(letters, k=random.randrange(30))) for _ in range(3000)]
    ids, at = WordEncoder(source).encode(pa.array(texts))
    expected = Tokenizer.from_str(source).encode_batch_fast(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in expected]


def test_added_tokens_beside_all_white_space():
    source = default_tokenizer(BYTES)
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    parts = [*spaces, "<|endoftext|>", "<|endoftext|>", "ab", "é", " ", "<|"]
    draw = random.Random(6)
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 9))) for _ in range(20_000)]
    ids, at = WordEncoder(source).encode(pa.array(texts))
    expected = Tokenizer.from_str(source).encode_batch_fast(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in expected]


@pytest.mark.parametrize("size,kinds", [(1, 1), (5, 3), (3000, 1), (700_001, 40_000)])
def test_entropy_coding_round_trip(size, kinds):
    ids = (np.random.default_rng(size).pareto(1, size) * 10 % kinds).astype(np.uint32)
    coded = frequency_table(ids)
    table = table_from_bytes(coded.to_bytes())
    block, slots = encode_block(ids, coded), slot_symbols(table)
    assert (decode_block(block, table, slots) == ids).all()
    last = decode_part(block, table, slots, len(block.offsets) - 1)
    assert (last == ids[-len(last):]).all()
    with pytest.raises(ValueError, match="damaged"):
        decode_block(block._replace(crc32=block.crc32 ^ 1), table, slots)


def test_token_files(spark, docs, empty, tmp_path):
    source = default_tokenizer(BYTES)
    write_tokens(docs, source, str(tmp_path / "files"))
    rows, start = sorted(read_tokens(spark, str(tmp_path / "files")).collect()), 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = Tokenizer.from_str(source).encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, bytes(row.ids)) == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_tokens(empty, source, str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_words_decode_as_the_library_does(docs, empty):
    source = default_tokenizer(WORDS)
    library = Tokenizer.from_str(source)
    for row in decode_documents(encode_documents(docs, source), source).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert bytes(row.ids) == np.array(ids, "<u4").tobytes()
        assert row.text == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(empty, source).count() == 0


def test_packing(docs, empty):
    source = default_tokenizer(WORDS)
    rows = pack_documents(docs, source, 2048, keep_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        by_doc.setdefault(r.doc_id, []).extend(r.ids)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in enumerate(TEXTS):
        assert by_doc[i] == Tokenizer.from_str(source).encode(text or "", add_special_tokens=False).ids + [0]
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack_documents(empty, source).count() == 0


def test_packing_wastes_little():
    lengths = [random.randint(1, 2048) for _ in range(20_000)]
    assert pack(lengths, 2048)[2] <= 1.01 * sum(lengths) / 2048


def test_credentials_equal_a_plain_search(spark):
    # Random text out of made-up parts of credentials; the last one holds more matches than a block.
    kinds = {"assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    parts = ["token", "API_KEY", "passwd", ":", "=", " ", "'", "\n", "é😀", "AKIA", "A1B2C3D4", "0123456789abcdef", "beef", "x-y", "Zz"]
    chance = random.Random(5)
    texts = ["".join(chance.choices(parts, k=chance.randrange(60))) for _ in range(400)] + ["".join(chance.choices(parts, k=30_000))]

    def expected(text):
        spans = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern) in enumerate(kinds.items()) for m in re.finditer(pattern, text)
                 if len(m[1] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]]
        return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.base for r in find_credentials(docs).select("doc_id", span_text("base").alias("base")).collect()}
    assert [found[i] for i in range(len(texts))] == [expected(t) for t in texts]
    assert found[len(texts) - 1].count(",") > 500


def test_masking_equals_plain_slices(spark):
    # Passwords, identifiers and addresses are made up for this test; parts of several kinds overlap.
    parts = ["password=abcdef0123456789abcdef0123456789 ", "AKIA" + "B2" * 9, " https://x.example/token=abcdefgh ", "é😀\n", "word " * 300, "f" * 30]
    chance = random.Random(8)
    texts = ["".join(chance.choices(parts, k=chance.randrange(1, 12))) for _ in range(200)]
    texts += ["".join(chance.choices(parts, k=20_000)), "x" * 4096 + " " + "f" * 24, "f" * 8192, "é" * 4095 + " " + "f" * 4096]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def expected(text, spans):
        at, out = 0, []
        for start, kind, end in spans:
            if start >= at:
                out += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join(out) + text[at:]

    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans] for r in find_credentials(docs).select("doc_id", "spans").collect()}
    masked = {r.doc_id: r.text for r in mask_credentials(docs).collect()}
    assert masked == {i: expected(t, found[i]) for i, t in enumerate(texts)}
    assert len(found[200]) > 5000
