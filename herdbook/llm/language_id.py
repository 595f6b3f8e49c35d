"""Language identification by compression.

A text compresses best after text of its own language.  For each language, a
sample of labelled text serves as a raw-content zstandard dictionary; a
document is cut into blocks, each is compressed with every dictionary, and the
language with the smallest total wins.  The lead over the others, as a share of
the compressed size, is the confidence: narrow leads are rejected, however long
the text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm.common import fold, read_corpus

UNKNOWN = "und"
#: Labelled documents sampled for each language, and the characters taken from each, from any place in its text.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 400, 1_000
BLOCK_BYTES = 4_096
LEVEL = 5
#: What a lead counts, as a share of the compressed size: 99 % of documents in a learnt language lead by 9 % or
#: more, random letters mostly by under 4 %.  Leads of 6 % score 0.5 among four.
LEAD_WEIGHT = 26.0
LEAST_SCORE = 0.5


def letters(text: str = "text"):
    """The words of a text in lower case, without digits and signs."""
    return F.trim(F.regexp_replace(F.lower(F.col(text).cast("string")), r"[^\p{L}]+", " "))


def language_samples(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary per language from ``labelled`` (doc_id, text, lang).

    At most about ``documents`` rows of each language are used, spread evenly by
    a hash of their id.
    """
    rows = labelled.where(F.col("lang").isNotNull())
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}
    share = F.lit(None).cast("double")
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, documents / n)).otherwise(share)
    chance = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) / 1_000_000
    found: dict[str, list[str]] = {lang: [] for lang in sizes}
    picked = rows.where(chance < share).select("lang", "doc_id", letters().alias("text"))
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.lit(1), F.length("text") - chars + 1))
    for row in picked.select("lang", F.substring(F.col("text"), start.cast("int"), F.lit(chars)).alias("text")).collect():
        if row.text:
            found[row.lang].append(row.text)
    return {lang: " ".join(sorted(texts)).encode() for lang, texts in sorted(found.items()) if texts}


class CompressionClassifier:
    """Compressed sizes of a text after each language's sample."""

    def __init__(self, samples: dict[str, bytes], level: int = LEVEL):
        self.languages = list(samples)
        self._compressors = [self._compressor(sample, level) for sample in samples.values()]

    @staticmethod
    def _compressor(sample: bytes, level: int):
        import zstandard

        known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=level)
        return zstandard.ZstdCompressor(dict_data=known, write_checksum=False, write_dict_id=False)

    def sizes(self, text: str) -> np.ndarray:
        data = text.encode()
        blocks = [data[a:a + BLOCK_BYTES] for a in range(0, len(data), BLOCK_BYTES)]
        return np.array([sum(len(c.compress(block)) for block in blocks) for c in self._compressors])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its score, 1 for a sure one and 1 / languages for a tie; UNKNOWN without letters."""
        if not text or not self.languages:
            return UNKNOWN, 0.0
        sizes = self.sizes(text)
        best = int(sizes.argmin())
        return self.languages[best], float(1 / np.exp2(-LEAD_WEIGHT * (sizes / sizes[best] - 1)).sum())


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Add lang_pred and score to ``docs``, judging the whole text of each.

    A null text, or one without letters, is UNKNOWN with score 0.  Ties go to
    the language that sorts first.  Repeated rows stay, and an empty table gives an
    empty one.  Other columns stay as they are, apart from
    earlier ones named lang_pred or score.
    """
    docs = docs.drop("lang_pred", "score")
    names = docs.columns
    out = docs.select(*names, letters().alias("_letters"))
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(samples)
        for batch in batches:
            found = [classifier.predict(text.as_py()) for text in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                [*names, "lang_pred", "score"])

    return out.mapInArrow(judge, schema)


def keep_identified(docs: DataFrame, samples: dict[str, bytes], least: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without those whose language has no clear lead."""
    judged = identify_languages(docs, samples)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(*docs.columns)


def identify_languages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_corpus(spark, sf_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    samples = language_samples(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), samples).drop("text")
