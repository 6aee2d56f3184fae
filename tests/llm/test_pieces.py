"""Tokenization against the sentencepiece library, and exact round trips."""

import os
import random
import time
import tracemalloc

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from tillbook.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the tokenizer files")
ODD = [None, "", " ", "  two  spaces ", "naïve 日本語 🙂🙂\n\ttabs", "\x00", "a" * 3000, "The quick brown fox jumps over 13 lazy dogs."]


def random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    return [" ".join("".join(rng.choices("abcdeghinorstuéß", k=rng.randint(1, 12))) for _ in range(9)) for _ in range(n)]


def test_merged_pieces_equal_the_library():
    own, library = pieces.load_pieces(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = ODD + random_texts(300)
    assert pieces.encode_texts(pa.array(texts), own).to_pylist() == library.encode([t or "" for t in texts])


def test_long_runs_without_spaces_equal_the_library():
    own, library = pieces.load_pieces(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdeghinorstuéß日", k=n)) for n in (1999, 2001, 30_000)] + ["é" * 5000, "ab " + "x" * 9000]
    assert pieces.encode_texts(pa.array(texts), own).to_pylist() == library.encode(texts)
    start = time.monotonic()
    pieces.encode_texts(pa.array(["".join(rng.choices("abcdeghinorstu", k=1_000_000))]), own)
    assert time.monotonic() - start < 60


def test_short_units_merge_together(monkeypatch):
    own, calls, merge = pieces.load_pieces(MODEL), [], pieces._merge
    monkeypatch.setattr(pieces, "_merge", lambda *args: calls.append(args) or merge(*args))
    pieces.encode_texts(pa.array(["a bc def ghij klmno pqrstu vwxyzab cdefghij"]), own)
    assert len(calls) == 1


def test_encoding_hands_on_a_batch_in_parts():
    own = pieces.load_pieces(MODEL)
    texts = pa.array([t * 60 for t in random_texts(600)])
    parts = list(pieces.encoded_parts(texts, own, pieces.Known()))
    assert len(parts) > 2
    assert pa.concat_arrays(parts).equals(pieces.encode_texts(texts, own))


def test_decoding_holds_a_bounded_part(spark):
    own = pieces.load_pieces(MODEL)
    texts = [t * 60 for t in random_texts(300)]
    ids = pieces.encode_texts(pa.array(texts), own)
    tracemalloc.start()
    assert pieces.decode_ids(ids, own).to_pylist() == texts
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * sum(map(len, texts)) + 50 * pieces.DECODED_IDS


def test_best_paths_equal_the_library(scratch):
    # The same pieces as a unigram model; distinct small scores leave no ties.
    model = model_pb2.ModelProto.FromString(open(MODEL, "rb").read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    rng = random.Random(1)
    for piece in model.pieces:
        piece.score = -5 - 10 * rng.random()
    with open(f"{scratch}/unigram.model", "wb") as out:
        out.write(model.SerializeToString())
    own, library = pieces.load_pieces(f"{scratch}/unigram.model"), sentencepiece.SentencePieceProcessor(model_file=f"{scratch}/unigram.model")
    texts = random_texts(300)
    got, want = pieces.encode_texts(pa.array(texts), own).to_pylist(), library.encode(texts)
    assert sum(a == b for a, b in zip(got, want)) >= 298  # the library adds in single precision


def test_round_trip(spark):
    own = pieces.load_pieces(MODEL)
    texts = ODD + ["a literal ▁ mark"] + random_texts(50)
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("ids", pieces.encode("text", own))
    assert [r.back for r in df.select(pieces.decode("ids", own).alias("back")).collect()] == [t or "" for t in texts]
    assert df.limit(0).select(pieces.decode("ids", own)).count() == 0
