import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from repostlens.llm.bpe import OffsetTable, WordEncoder, decode_ids, encode_texts
from repostlens.llm.chunk_cache import MAX_CHARS, ChunkCache
from repostlens.llm.token_files import TokenReader, read_token_files, text_encoder, write_token_files
from repostlens.session import work_path

# Made up for the test: white space of every kind, special tokens, scripts and very long words.
ODD = ["", " ", "  a  b   c ", "a \n b\n\n c", "<|endoftext|> x<|startoftext|>Y", "ΣΑΣ Σ İI É e\u0301", "a\x1cb \x1f\x85 c\u00a0d\u2003e",
       "日本語 한국어 🎉👩‍👧 12345 don't WE'LL 'S", "a" * 3000, "\t\tif  x:\n\t  y", "ﬁ ǅ ẞ", "'s's'''s !!!???***"]


def tokenizer_json(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def texts():
    rng = random.Random(4)
    return ODD + ["".join(rng.choices("abcdefthinAZ '.,!\n\t \u00a0éΣ0123<|>日\u0301", k=rng.randint(1, 80))) for _ in range(500)]


def test_encoders_equal_the_library():
    word, byte = tokenizer_json("word_bpe_49k.json"), tokenizer_json("byte_bpe_50k.json")
    encoder, table, library = WordEncoder(word), OffsetTable(word), Tokenizer.from_str(word)
    for text, expected in zip(texts(), library.encode_batch(texts(), add_special_tokens=False)):
        ids = np.frombuffer(encoder.encode_chunk(text), "<u4").tolist()
        assert ids == expected.ids
        assert table.decode(np.array(ids, dtype=int)) == library.decode(ids, skip_special_tokens=False)
    expected = Tokenizer.from_str(byte).encode_batch(texts(), add_special_tokens=False)
    assert [ids.tolist() for ids in text_encoder(byte)(texts())] == [e.ids + [2] for e in expected]


def test_only_short_chunks_are_remembered(monkeypatch):
    caches = []
    start = ChunkCache.__init__
    monkeypatch.setattr(ChunkCache, "__init__", lambda self, *args: caches.append(self) or start(self, *args))
    byte = tokenizer_json("byte_bpe_50k.json")
    encode = text_encoder(byte, 3)
    # Made up for the test: prose with double spaces and indents, and text without spaces.
    prose = [f"Line {n} ends here.  The next one\n    follows it." * 9 for n in range(50)] + ["日本語" * 200, "x" * 500, "日本語" * 200]
    expected = [e.ids + [3] for e in Tokenizer.from_str(byte).encode_batch(prose, add_special_tokens=False)]
    for _ in range(2):
        assert [ids.tolist() for ids in encode(prose)] == expected
    assert 0 < max(map(len, caches[0].known)) <= MAX_CHARS
    encoder = WordEncoder(tokenizer_json("word_bpe_49k.json"))
    assert encoder.encode_chunk("日本語" * 200) == encoder.encode_chunk("日本語" * 200)
    assert not encoder.encoded


def test_words_are_remembered_without_the_signs_around_them(monkeypatch):
    caches = []
    start = ChunkCache.__init__
    monkeypatch.setattr(ChunkCache, "__init__", lambda self, *args: caches.append(self) or start(self, *args))
    byte = tokenizer_json("byte_bpe_50k.json")
    # Made up for the test: 200 words, each before 20 different signs and line breaks.
    words, signs = [chr(97 + n % 26) * (n // 26 + 1) for n in range(200)], [*".,;:!?)]}*", *(f"{c}\n" for c in ".,;:!?)]}*")]
    prose = [" ".join(word + sign + word for word in words) for sign in signs]
    expected = [e.ids + [4] for e in Tokenizer.from_str(byte).encode_batch(prose, add_special_tokens=False)]
    assert [ids.tolist() for ids in text_encoder(byte, 4)(prose)] == expected
    assert len(caches[0].known) <= 2 * len(words) + len(signs)


def test_byte_encoder_equals_the_library_beside_quotes_and_new_characters():
    byte, rng = tokenizer_json("byte_bpe_50k.json"), random.Random(5)
    # Made up for the test: short forms, white space of every kind, signs, and characters newer than some Unicode versions.
    parts = ["'", "s", "t", "re", "ve", "ll", "'S", " ", "  ", "\n", "a", "\u00e9", "\u0436", "\u65e5", "1", "\u00bd", "!", "\u2026",
             "\U0001f389", "\u0301", "\u1c8a", "\x1c", "\x85", "\u3000", "\u180e", "\0", "<|endoftext|>"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    expected = [e.ids + [2] for e in Tokenizer.from_str(byte).encode_batch(mixed, add_special_tokens=False)]
    assert [ids.tolist() for ids in text_encoder(byte)(mixed)] == expected
    assert text_encoder(byte)([]) == []


def test_a_tokenizer_with_other_words_is_followed():
    spec = json.loads(tokenizer_json("byte_bpe_50k.json"))
    spec["pre_tokenizer"]["use_regex"] = False
    other = json.dumps(spec)
    expected = [e.ids + [2] for e in Tokenizer.from_str(other).encode_batch(ODD, add_special_tokens=False)]
    assert [ids.tolist() for ids in text_encoder(other)(ODD)] == expected


def test_ids_through_spark(spark):
    word = tokenizer_json("word_bpe_49k.json")
    docs = spark.createDataFrame([(n, t, "old") for n, t in enumerate([None, *ODD])], "doc_id long, text string, ids string")
    library = Tokenizer.from_str(word)
    rows = decode_ids(encode_texts(docs, word), word).collect()
    assert sorted(rows) == sorted(encode_texts(docs, word, decode=True).select("doc_id", "text", "ids", "decoded").collect())
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_files_return_what_was_written(spark):
    byte = tokenizer_json("byte_bpe_50k.json")
    rows = [(n * 7 % 1000, text) for n, text in enumerate(texts())] + [(3, "twice"), (3, "twice"), (None, "x"), (None, None)]
    uri = work_path(spark, "tokens")
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), uri, byte)
    found = sorted(read_token_files(spark, files).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    expected = [np.array(e.ids + [2], dtype="<u4").tobytes() for e in Tokenizer.from_str(byte).encode_batch(
        [text or "" for _, text in ordered], add_special_tokens=False)]
    assert [r.doc_id for r in found] == [doc_id for doc_id, _ in ordered]
    assert [zlib.crc32(r.ids) for r in found] == [zlib.crc32(ids) for ids in expected]
    assert [r.start for r in found] == (np.cumsum([0, *map(len, expected)])[:-1] // 4).tolist()
    assert TokenReader(files[0].uri).ids(1).tobytes() == expected[1]


def test_empty_table(spark):
    files = write_token_files(spark.createDataFrame([], "doc_id long, text string"), work_path(spark, "tokens"),
                              tokenizer_json("byte_bpe_50k.json"))
    assert files == [] and read_token_files(spark, files).count() == 0


def test_another_dictionary_is_refused(spark):
    byte = tokenizer_json("byte_bpe_50k.json")
    uri = work_path(spark, "tokens")
    files = write_token_files(spark.createDataFrame([(1, "a")], "doc_id long, text string"), uri, byte)
    with open(uri.removeprefix("file:") + "/dictionary", "ab") as f:
        f.write(b"x")
    with pytest.raises(ValueError, match="another dictionary"):
        TokenReader(files[0].uri)
