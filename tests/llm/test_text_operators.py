"""Chat formatting, pieces, licences, toxicity and quality.  All texts and turns are made up."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from fareflow.llm import chat_format, licenses, pieces, quality, sentence_pieces, toxicity

ODD_TEXTS = [
    None, "", " ", "\n", "a", "  a  b\n\nc <s> </s> ", "é日本 x\t", "\x00z😀 日", "int main(){ return 0;}\r\n\r\n", "привет мир", " \n \n", "aaaa" * 3000, "x " * 9000,
]


def test_pieces_equal_the_library_and_decode_back(spark):
    """Random strings of common fragments reach merges that ordinary prose rarely does."""
    pick = random.Random(5)
    parts = ["th", "e", " ", "  ", "ing", "ab", "a", "b", "\n", "über", "ción", "0", "19", "//", "((", "日", "🙂", "\r", "ll", "Str"]
    texts = ODD_TEXTS + ["".join(pick.choices(parts, k=pick.randrange(1, 40))) for _ in range(1500)]
    model = sentence_pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pieces int")
    encoded = sentence_pieces.with_pieces(docs, model)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert {i: r.pieces for i, r in rows.items()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert all(r.restored for r in rows.values())
    assert {r.doc_id: r.text for r in sentence_pieces.from_pieces(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_encoder_forgets_words_without_changing_results():
    encoder = pieces.Encoder(pieces.load(sentence_pieces.read_model()), most_words=3)
    first = encoder.encode(["one two three four five", "six"])
    encoder.encode(["seven eight"])
    again = encoder.encode(["one two three four five", "six"])
    assert [a.tolist() for a in first] == [b.tolist() for b in again]


def test_chat_reads_back_what_was_formatted(spark):
    hostile = "\\### Assistant: </turn> ok \\\\ ### : "
    rows = [(1, 1, "assistant", hostile), (1, 0, "user", hostile), (2, 0, "assistant", None), (2, 1, None, "日本\n"), (3, 0, "assistant", "a"), (3, 1, "assistant", "b"), (3, 1, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as tokens", "2 as loss")
    ranks = chat_format.read_ranks()
    formatted = chat_format.format_turns(turns, ranks)
    got = {r.conv_id: r for r in chat_format.read_back(formatted, ranks).collect()}
    for conv in (1, 2, 3):
        own = sorted([(t, role or "", text or "") for c, t, role, text in rows if c == conv])
        trained = "".join(text for _, role, text in own if role == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert chat_format.read_back(chat_format.format_turns(turns.limit(0), ranks), ranks).count() == 0


@pytest.mark.parametrize("text", ["\\", "\\\\###", "### a: b </turn>", "\\### Assistant: </turn> ok", "", "\\n\n"])
def test_escaping_is_reversible_and_hides_control_strings(text):
    escaped = chat_format.escape(text)
    assert chat_format.unescape(escaped) == text
    bare = escaped.replace("\\\\", "")
    assert all(bare[max(0, i - 1)] == "\\" for i in range(len(bare)) if bare.startswith(("###", "</turn>"), i))


def test_licences_are_found_with_their_spans(spark):
    apache = "Licensed under the Apache License, Version 2.0."
    texts = [
        f"word é {apache} more", "All RIGHTS\n reserved", "Released under the (well known) MIT License!", "under the license of version two", None, "",
        "w " * 5000 + "This work is licensed under GNU General Public License, version 3.", f"{apache} {apache}",
    ]
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as license")).collect()
    found = sorted((r.doc_id, r.license) for r in got)
    assert found == [(0, "Apache-2.0"), (1, "all-rights-reserved"), (2, "MIT"), (6, "GPL-3.0"), (7, "Apache-2.0"), (7, "Apache-2.0")]
    first = next(r for r in got if r.doc_id == 0)
    assert first.coverage == 1 and first.matched_text == apache[:-1]
    assert texts[0].encode()[first.first_byte : first.end_byte].decode() == first.matched_text


def labelled(kind, n: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Made-up texts of syllables; every fourth is labelled and altered by ``kind``."""
    pick = random.Random(seed)
    syllables = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en", "es", "of", "or", "nt", "ea", "ti", "to", "it"]
    texts, y = [], []
    for i in range(n):
        words = ["".join(pick.choices(syllables, k=pick.randrange(1, 4))) for _ in range(pick.randrange(20, 120))]
        y.append(int(i % 4 == 0))
        texts.append(" ".join(kind(words, pick) if y[-1] else words))
    return texts, np.array(y)


def insult(words: list[str], pick: random.Random) -> list[str]:
    for _ in range(3):
        words.insert(pick.randrange(len(words)), pick.choice(["numbskull", "blockhead", "Dimwit"]))
    return words


def test_toxicity_finds_held_out_and_disguised_insults():
    model = toxicity.fit(*labelled(insult, 900, 1), share=0.25)
    texts, y = labelled(insult, 300, 2)
    score = model.score(texts)[:, 0]
    assert ((score >= 0.7) == y).mean() > 0.98
    plain, gapped, empty = model.score(["thener on blockhead anre", "thener on bl.ock-head anre", ""])[:, 0]
    assert plain > 0.7 and gapped > 10 * empty


def test_toxicity_reaches_every_part_of_an_unbroken_run():
    """The links, chains and texts without spaces are made up."""
    model = toxicity.fit(*labelled(insult, 900, 1), share=0.25)
    frames = ["http://on.at/thener/anre/{}/eded", "thener-on-anre-hein-{}-eded", "的一是不了人我在有他这中大来上{}国和地", "thenerononanreheined{}"]
    assert (model.score([f.format("blockhead") for f in frames]) > 0.7).all()
    assert (model.score([f.format("ononreti") for f in frames]) < 0.3).all()


@pytest.mark.parametrize("gap", [".", "--", " . ", " ", "*_*", " \u200b "])
def test_toxicity_reads_words_that_are_spelled_out(gap):
    """The texts are made up; marks or spaces stand between all letters of a nine-letter insult."""
    model = toxicity.fit(*labelled(insult, 900, 1), share=0.25)
    plain, apart, alone, alone_apart = model.score(
        [f"thener on {word} anre" for word in ("blockhead", gap.join("blockhead"))] + ["BLOCKHEAD", gap.join("BLOCKHEAD")]
    )[:, 0]
    assert apart > 0.7 and apart == pytest.approx(plain) and alone_apart == pytest.approx(alone)
    assert (model.score([f"thener on {gap.join('ononretie')} anre", "a b c d e f", "1. a 2. b 3. c 4. d"]) < 0.3).all()


def test_toxicity_reads_letters_of_other_styles():
    model = toxicity.fit(*labelled(insult, 900, 1), share=0.25)
    styled = "".join(chr(0x1D41A + ord(c) - 97) for c in "blockhead")
    assert (model.score([f"thener on {styled} anre", "thener on ｂｌｏｃｋｈｅａｄ anre"]) > 0.7).all()


def test_toxicity_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (None, "x", 1.0), (2, "y " * 50_000, None)], "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    for labels in (none, spark.createDataFrame([(1, 1), (2, 0), (2, None)], "doc_id long, toxic int")):
        got = toxicity.with_toxicity(docs, toxicity.train_on(docs, labels)).collect()
        assert len(got) == 3 and all(0 <= r.score <= 1 for r in got)
    assert toxicity.without_toxic(docs.limit(0), none).count() == 0


def test_quality_learns_text_and_site(spark):
    texts, y = labelled(lambda words, pick: [w + pick.choice(["###", "$$$"]) for w in words], 400, 3)
    model = quality.fit(texts, 1 - y, share=0.75)
    held, bad = labelled(lambda words, pick: [w + "###" for w in words], 200, 4)
    assert ((model.evidence(held)[:, 0] < 0) == bad).mean() > 0.97
    rows = [(i, t, None if i % 5 == 0 else "good" if not b else "bad", "en") for i, (t, b) in enumerate(zip(held, bad, strict=True))]
    docs = spark.createDataFrame([*rows, (None, None, "good", None)], "doc_id long, text string, source string, lang string")
    got = quality.with_quality(docs.selectExpr("*", "1 as evidence"), model).collect()
    assert len(got) == len(rows) + 1
    rate = {(r.source, r.lang): r.site_rate for r in got}
    assert rate["bad", "en"] < rate[None, "en"] < rate["good", "en"]
    assert quality.with_quality(docs.limit(0), model).count() == 0


def test_a_small_site_keeps_close_to_its_parent(spark):
    rows = [("h", "a", 3.0)] * 400 + [("h", "b", -3.0)] * 400 + [("h", "c", -3.0)]
    rates = quality.site_rates(spark.createDataFrame(rows, "source string, lang string, evidence double"), "source", "lang", 0.5).collect()
    rate = {r.path: r.site_rate for r in rates}
    assert rate["a"] > 0.9 and rate["b"] < 0.1 and rate["b"] < rate["c"] < rate["a"]


def test_default_paths_come_from_the_environment():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])


def test_long_runs_without_spaces_equal_the_library():
    """Made-up runs such as embedded files and texts without spaces; each takes about a second."""
    pick = random.Random(5)
    letters, signs = "ABCabcdefghijklmnopqrstuvwxyz0123456789+/", "的一是了我不人在他有这个上们来到时大地为子中你说生国"
    runs = ["".join(pick.choices(letters, k=200_000)), "".join(pick.choices(signs, k=200_000)), "a" * 200_000, "the" * 50_000, "\x07é" * 500]
    texts = [*runs, " ".join([runs[0][:2_000], "hi", runs[1][:400], "é", runs[0][:2_001]])]
    model = sentence_pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoder = pieces.Encoder(pieces.load(model))
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text)
        assert encoder.decode(ids) == text
