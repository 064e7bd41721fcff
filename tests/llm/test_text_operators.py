"""Corpus operators on small made-up rows, against brute-force versions of what they compute."""

import time
import tracemalloc
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwarden.llm import (compression_quality, fertility, licenses, near_copies, packing, repeated_text,
                           surrogates)
from logwarden.llm.license_texts import TEXTS, long_texts
from logwarden.llm.tokens import BYTE_BPE, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, key string, score string"
PROSE = [" ".join(f"{a}{b}" for a in ("sun", "river", "stone", "cloud", "field") for b in ("light", "side", f"n{k}"))
         for k in range(12)]


def documents(spark, texts):
    """Texts under rising ids, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "en", "s", "k", "x") for k, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "a b c d e f g", "é  ß  \x1c x <|endoftext|> y", "w " * 3000,
       "line one here\nline one here\n\nother # line", *PROSE[:3], PROSE[0], "tail  \n"]


def test_counts_equal_those_by_regular_expressions(spark):
    found = {r.doc_id: r for r in fertility.judge(fertility.measure(documents(spark, ODD))).collect()}
    for k, text in enumerate(ODD):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        times = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if times[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside)), text
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_symbol_noise_falls_back_to_bytes_and_is_rejected(spark):
    noise = " ".join(chr(0x2800 + k % 250) * 5 for k in range(200))  # made-up noise in Braille patterns
    noisy = fertility.judge(fertility.measure(documents(spark, [noise]))).first()
    assert noisy.byte_share > 0.5 and noisy.fertility_failed and not noisy.kept


def test_packed_pieces_hold_each_id_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    pieces = packing.pack(documents(spark, ODD).coalesce(1), capacity=64).collect()
    for k, text in enumerate(ODD):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        own = sorted((r for r in pieces if r.doc_id == k), key=lambda r: r.start)
        assert [r.start for r in own] == [sum(r.length for r in own[:j]) for j in range(len(own))]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        for r in own:
            part = b"".join(i.to_bytes(4, "little") for i in ids[r.start : r.start + r.length])
            assert r.ids_crc32 == zlib.crc32(part)
    filled = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64 and sum(64 - n for n in filled.values()) < 64


def test_classifier_tells_held_out_texts_apart(spark):
    good = [f"{PROSE[k % 12]} number{k}" for k in range(120)]
    bad = [" ".join(f"{w}$$$ ###" for w in PROSE[k % 12].split()) + f"%%% {k}" for k in range(120)]  # made-up junk
    docs = documents(spark, [*good, *bad, None, ""])
    labels = docs.filter("doc_id < 240").select("doc_id", (F.col("doc_id") < 120).cast("int").alias("quality"))
    model = compression_quality.fit(docs, labels, F.col("doc_id") % 5 != 0)
    scores = {r.doc_id: r.own for r in compression_quality.score(docs, model, into="own").collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    held_out = [k for k in range(240) if k % 5 == 0]
    assert sum((scores[k] >= 0.5) == (k < 120) for k in held_out) >= 0.95 * len(held_out)
    none = compression_quality.fit(docs, labels.limit(0))
    assert compression_quality.score(docs, none, into="own").first().own == 0.5


@pytest.mark.parametrize("most", [repeated_text.GROUP_WORDS, 25])
def test_repeated_windows_are_removed_as_by_brute_force(spark, monkeypatch, most):
    indexed, search = [], repeated_text._searched
    monkeypatch.setattr(repeated_text, "GROUP_WORDS", most)
    monkeypatch.setattr(repeated_text, "_searched", lambda found, size: indexed.append(found) or search(found, size))
    window = 10
    texts = [*ODD, f"intro {PROSE[1]} end", "x y z " * 5, "p q r s t u v w x y z"]
    words = {k: WORD.findall(t or "") for k, t in enumerate(texts)}
    times = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    expected = {}
    for k, own in words.items():
        gone = {j for i in range(len(own) - window + 1) if times[tuple(own[i : i + window])] > 1
                for j in range(i, i + window)}
        kept = " ".join(w for j, w in enumerate(own) if j not in gone)
        expected[k] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = repeated_text.removed(documents(spark, texts), window)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    held = Counter()
    for r in indexed[0].collect():
        held[r.anchor] += len(r.text.split())
    assert max(held.values()) <= most


def test_components_of_near_copies_equal_brute_force(spark):
    base = " ".join(f"w{k}" for k in range(200))
    # A chain: each text is like the next, the ends are not alike. Then copies that differ in case only.
    chain = [" ".join([f"v{j}" for j in range(12 * k)] + base.split()[12 * k :]) for k in range(5)]
    texts = [*ODD, *chain, base.upper(), "A B C", "a b c", "a b"]
    sets = []
    for t in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(t or "")]
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_copies.components(documents(spark, texts)).collect()}
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert near_copies.components(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("block", [near_copies.BLOCK_SHINGLES, 1000])
def test_one_link_joins_two_groups_of_closer_copies(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    left = [f"w{k}" for k in range(400)]
    right = [*left[:100], *(f"v{k}" for k in range(28)), *left[128:]]  # shares 85.05% with left
    texts = []
    for side, words in (("x", left), ("y", right)):
        copies = [[*words[:at], f"{side}{at}", *words[at + 1 :]] for at in range(200, 380, 15)]
        texts += [" ".join(w) for w in (*copies[:6], words, *copies[6:])]
    found = near_copies.components(documents(spark, texts)).collect()
    assert {r.component_id for r in found} == {0}


def test_licences_match_whole_texts_and_notices(spark):
    mit = TEXTS[0][1]
    texts = [f"Copyright (c) 2020 A Person\n\n{mit.upper()}", mit.replace("sublicense", "sub-licence"), f"{mit} And more.",
             "Some text.\nReleased under the MIT Licence.\nMore.", None, "", "...", mit]
    found = {r.doc_id: r for r in licenses.scan(documents(spark, texts), licenses.known_licenses(spark)).collect()}
    assert [found[k].license_id for k in range(len(texts))] == ["MIT", "MIT", None, None, None, None, None, "MIT"]
    assert found[3].notice_ids == ["MIT"] and found[4].text_digest is None


def test_licences_match_long_texts_and_usual_forms(spark):
    long = dict(reversed(long_texts()))
    bsd = next(t for i, t in TEXTS if i == "BSD-2-Clause")
    texts = [*(long[i] for i in sorted(long)), long["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 A Person"),
             long["GPL-3.0-only"].partition("How to Apply These Terms to Your New Programs\n")[0],
             f"Copyright (c) 2020, A Person\nAll rights reserved.\n\n{bsd}", bsd.replace("1. ", "* ").replace("2. ", "* ")]
    found = {r.doc_id: r for r in licenses.scan(documents(spark, texts), licenses.known_licenses(spark)).collect()}
    assert [found[k].license_id for k in range(len(texts))] == [
        *sorted(long), "Apache-2.0", "GPL-3.0-only", "BSD-2-Clause", "BSD-2-Clause"]


# Made-up personal data.
ENTITIES = ["ann.lee7@mail.example.com", "+1 (212) 555-0147", "4242 4242 4242 4242", "93.184.216.34",
            "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"]


def test_surrogates_keep_format_and_identity(spark):
    text = "Ask Mrs. Anna Schmidt: " + ", ".join(ENTITIES) + ". Schmidt agreed; ANN.LEE7@MAIL.EXAMPLE.COM too."
    docs = documents(spark, [text, text, None, "", "Nothing here 12 or 1.5."])
    first, again, null, empty, plain = [r.replaced for r in surrogates.pseudonymise(docs, "k").orderBy("doc_id").collect()]
    assert first == again and null.text is None and empty.text == "" and plain == ("Nothing here 12 or 1.5.", 0)
    assert not any(e.lower() in first.text.lower() for e in [*ENTITIES, "Schmidt", "Anna "])
    assert first.n_entities == 9 and surrogates._luhn(re.search(r"(?:\d{4} ){3}\d{4}", first.text)[0])
    emails = re.findall(r"\S+@\S+\.com", first.text, re.I)
    assert len(emails) == 2 and emails[0].lower() == emails[1].lower()


# Made-up names and numbers.
@pytest.mark.parametrize("text", [
    "Then Anna Schmidt wrote, call 020 7946 0958 or 212-555-0147", "Dass Klaus Weber anrief: 030 1234567 oder +49 30 123456",
    "Hier Camille Durand a dit +33 1 42 68 53 00 ou 01 42 68 53 00", "Ayer Lucia Moreno dijo 912 345 678 o +34 612 34 56 78",
    "Вчера Анна Петрова дала +7 495 123-45-67 и +7 (495) 123-45-67"])
def test_names_without_titles_and_phones_of_each_language(text):
    found = [(text[a:b], kind) for a, b, kind in surrogates.entities(text)]
    assert [v for v, kind in found if kind == "name"] == text.split()[1:3]
    phones = [v for v, kind in found if kind == "phone"]
    assert len(phones) == 2 and not re.search("[0-9]", re.sub("|".join(map(re.escape, phones)), "", text))
    new, count = surrogates.replace_entities(text, b"k")
    assert count == 4 and not any(v in new for v, _ in found)
    assert [kind for *_, kind in surrogates.entities(new)].count("phone") == 2


def test_plain_numbers_are_no_phones():
    assert surrogates.entities("From 0900-1200, 1 200 300, 2.500.000, +1 200, 2020-01-02 and 01.02.2020.") == []


def test_surrogates_are_a_permutation():
    values = [f"{k:04d}" for k in range(10_000)]
    new = [surrogates.surrogate(v, "card", b"k", lambda s: int(s) % 7 == 0) for v in values]
    assert sorted(new) == values and all(a != b for a, b in zip(values, new, strict=True))


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the tables")
def test_repeated_text_on_the_tables(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    assert repeated_text.removed(docs).count() == docs.count()


def test_pairing_a_large_bucket_takes_little_memory():
    rows = near_copies.PAIRED_ROWS
    signs = np.random.default_rng(1).integers(0, 2, (rows, 4)).astype(np.uint64)  # all alike but for a few places
    tracemalloc.start()
    pairs = near_copies._pairs(np.zeros(rows, int), np.arange(rows), np.full(rows, 100), signs, 80)
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held < 100 << 20 and {*pairs["a"].to_pylist(), *pairs["b"].to_pylist()} == set(range(rows))


def test_personal_data_in_any_script_and_form():
    """All addresses and numbers are made up; the bank account has valid check digits."""
    key = b"test"
    texts = ["张伟@例子.com", "łś@żź.pl", "2001:db8::8a2e:370:7334", "123-45-6789", "DE89 3704 0044 0532 0130 00", "+493012345678",
             "ab@x.org", "+1 212 555 0147"]
    replaced = [surrogates.replace_entities(f"At {t} now", key) for t in texts]
    assert all(n == 1 and t not in new for t, (new, n) in zip(texts, replaced))
    assert len({new for new, _ in replaced}) == len(texts)
    assert replaced[5][0].startswith("At +49") and replaced[7][0].startswith("At +1 ")
    account = replaced[4][0][3:-4].replace(" ", "")
    assert account.startswith("DE") and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_personal_data_in_very_long_texts():
    for text in ("a" * 1_000_000 + " @ b", "a.b-" * 250_000 + "@", "7" * 1_000_000, "1:" * 300_000, "Anna " * 200_000):
        began = time.process_time()
        surrogates.entities(text)
        assert time.process_time() - began < 3
