"""Packing, the token store and the piece codec against the plain tokenizers.  All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest

from herdbook.llm.bpe import TOKENIZER_FILE, WordEncoder, read_tokenizer
from herdbook.llm.packing import pack_documents
from herdbook.llm.piece_codec import MODEL_FILE, check_decoding, encode_and_decode, encode_documents, read_model
from herdbook.llm.wavelet_store import WaveletMatrix, count_token, read_documents, write_store


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeéñü日🙂") for _ in range(rng.randrange(1, 9)))
    made = [" ".join(word() for _ in range(rng.choice((1, 20, 90, 400)))) for _ in range(60)]
    made += ["", None, " ", "  two  gaps ", "line\n\n next\tone ", "<|endoftext|> is text here", "x" * 30_000, "don't stop 1234 times..."]
    return [(k * 2, text) for k, text in enumerate(made)]


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_store_gives_the_ids_of_whole_texts(texts, plain):
    made = [text for _, text in texts] + ["a\0b \0c, \0, d", "one,two.  three)\n four:\n\nfive ;six", "año; año, l'été's. x.5 5.x $$$ y$$$"]
    for keep in (1, 50, 1_000_000):
        words = WordEncoder(read_tokenizer(), keep)
        for _ in range(2):
            assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(made, at_once=300)] == [plain(text) for text in made]


def test_known_words_are_not_encoded_again():
    words, seen = WordEncoder(read_tokenizer(), keep=4), []
    encode_words = words._encode_words
    words._encode_words = lambda new: seen.extend(new) or encode_words(new)
    # Made-up texts: the same word before different signs, and in use while others come and go.
    for text in ("- herd herd, herd. herd!", "- herd one two", "- herd three four", "- herd five six"):
        list(words.encode([text]))
    assert seen.count("herd") == 1 and not any(word.startswith("herd") and word != "herd" for word in seen)


def test_packed_pieces_hold_every_token_once(spark, texts, plain):
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    rows = pack_documents(docs, read_tokenizer()).collect()
    ids = {doc_id: plain(text) + [0] for doc_id, text in texts}
    pieces, sequences = {}, {}
    for r in rows:
        assert r.ids_crc32 == crc(ids[r.doc_id][r.start:r.start + r.length])
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, own in ids.items():
        at = 0
        for k, (piece, start, length) in enumerate(sorted(pieces[doc_id])):
            assert (piece, start) == (k, at) and (k == 0 or length == 2048)
            at += length
        assert at == len(own) and (len(own) > 2048 or len(pieces[doc_id]) == 1)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / 2048 + 1


def test_packing_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, None, None)], "doc_id long, text string, length int")
    assert pack_documents(docs, read_tokenizer()).count() == 3
    assert pack_documents(docs.where("length = 6"), read_tokenizer()).count() == 0


def test_store_returns_every_document(spark, texts, plain, tmp_path):
    docs = spark.createDataFrame(texts[::-1], "doc_id long, text string").repartition(4)
    write_store(docs, read_tokenizer(), f"{tmp_path}/store", shard_tokens=3_000)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_documents(spark, f"{tmp_path}/store").collect()}
    at, wanted, ends = 0, {}, 0
    for doc_id, text in texts:
        ids = plain(text) + [2]
        wanted[doc_id] = at, len(ids), crc(ids)
        at, ends = at + len(ids), ends + ids.count(2)
    assert found == wanted
    assert count_token(spark, f"{tmp_path}/store", 2).groupBy().sum("n").first()[0] == ends


def test_store_of_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_store(docs, read_tokenizer(), f"{tmp_path}/store")
    assert read_documents(spark, f"{tmp_path}/store").count() == 0


@pytest.mark.parametrize("top, size", [(1, 900), (2, 4_096), (50_000, 5_000), (70_000, 900)])
def test_wavelet_matrix_queries(top, size):
    tokens = np.random.default_rng(top).integers(0, top, size)
    tokens[::3] = top - 1
    matrix = WaveletMatrix.build(tokens)
    assert matrix.tokens().tolist() == tokens.tolist()
    assert [matrix.access(k) for k in range(0, size, 7)] == tokens[::7].tolist()
    for token in (0, top - 1, int(tokens[5]), top + 9):
        places = np.flatnonzero(tokens == token).tolist()
        prefixes = (0, 1, 450, size // 2, size)
        assert [matrix.rank(token, k) for k in prefixes] == [sum(p < k for p in places) for k in prefixes]
        some = range(0, len(places), 1 + len(places) // 300)
        assert [matrix.select(token, k) for k in some] == [places[k] for k in some] and matrix.select(token, len(places)) == -1


def test_pieces_of_split_documents_equal_those_of_whole_ones(spark, texts):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    encoded = encode_documents(spark.createDataFrame(texts, "doc_id long, text string"), read_model(), chunk_chars=157, block_chunks=8)
    found = {}
    for r in sorted(encoded.collect(), key=lambda r: (r.doc_id, r.chunk)):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {doc_id: processor.encode(text or "") for doc_id, text in texts}
    assert check_decoding(encoded, read_model()).where("not round_trip").count() == 0
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), read_model()).count() == 0


def test_round_trip_has_one_row_for_each_document(spark, texts):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    rows = texts + texts[-2:]  # repeated rows stay apart, also those of split documents
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = encode_and_decode(docs, read_model(), chunk_chars=157, block_chunks=8).collect()
    ids = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    assert sorted(map(tuple, found)) == sorted((doc_id, len(x), crc(x), True) for doc_id, x in ids)
