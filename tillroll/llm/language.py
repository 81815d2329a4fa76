"""Language identification by compression.

A text compresses best after text of its own language. Each language gets a raw
zstandard dictionary of sample passages; a text is encoded with every dictionary
and takes the language of the smallest encoding. A text that two languages encode
about equally well is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
BLOCK_CHARS = 1 << 14


@dataclass(frozen=True)
class LanguageModel:
    """Sample text of each language, the language with most documents first."""

    languages: tuple[str, ...]
    samples: tuple[bytes, ...]
    level: int = 3

    def encoders(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for sample in self.samples:
            words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=self.level)
            made.append(zstandard.ZstdCompressor(level=self.level, dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False))
        return made


def _words(text: str) -> str:
    return " ".join(LETTERS.findall(text.lower()))


def encoded_sizes(text: str, encoders: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Bytes that the words of a text take with each encoder, block by block."""
    words = _words(text)
    blocks = [words[at:at + BLOCK_CHARS].encode() for at in range(0, len(words), BLOCK_CHARS)]
    return np.array([sum(len(e.compress(b)) for b in blocks) for e in encoders])


def train(docs: DataFrame, passages: int = 64, passage_chars: int = 2000, max_languages: int = 200,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Sample passages of each language in ``lang_col``.

    The sample is bounded: ``passages`` documents, picked by a hash of their id, of
    ``passage_chars`` characters each for the ``max_languages`` most common
    languages. Rows without text or language teach nothing.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    common = labelled.groupBy(F.col(lang_col).alias("lang")).count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    pick = Window.partitionBy("lang").orderBy("hash", "id")
    picked = (labelled.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.xxhash64(id_col).alias("hash"))
              .withColumn("n", F.row_number().over(pick)).where(F.col("n") <= passages)
              .where(F.col("lang").isin([r["lang"] for r in common])))
    # At most passages * max_languages ids, so both the broadcast and the result are small.
    texts = (labelled.select(F.col(id_col).alias("id"), F.substring(text_col, 1, passage_chars).alias("text"))
             .join(F.broadcast(picked), "id").select("lang", "hash", "text").collect())
    samples: dict[str, list] = {r["lang"]: [] for r in common}
    for row in sorted(texts, key=lambda r: (r["hash"], r["text"]))[:passages * max_languages]:
        samples[row["lang"]].append(_words(row["text"]))
    return LanguageModel(tuple(samples), tuple(" ".join(s).encode() or b" " * 8 for s in samples.values()))


def identify(docs: DataFrame, model: LanguageModel, min_margin: float = 0.002, min_lead: int = 2, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to ``docs``; columns of those names are replaced.

    ``score`` is the share by which the runner-up's encoding is larger, 0 to 1; ties
    go to the more common language. A text is accepted if its score is at least
    ``min_margin`` and the runner-up's encoding at least ``min_lead`` bytes larger: on short
    texts, a lead of one byte was wrong more often than right. Null texts, texts without a letter, and any text under a model
    without languages are ``und`` with score 0, and rejected.
    """
    languages, has_letter = model.languages, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))

    @F.pandas_udf("lang string, score double, lead long")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = model.encoders()
        for series in texts:
            found = [best(text, languages, encoders) for text in series]
            yield pd.DataFrame(found, columns=["lang", "score", "lead"])

    # Only texts with a letter are encoded; the others are undetermined whatever the model says.
    asked = predict(F.when(has_letter, F.col(text_col)))
    clear = (F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= min_margin) & (F.col("found.lead") >= min_lead)
    return docs.select(F.struct("*").alias("doc"), asked.alias("found")).select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score", "accepted")],
        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), clear.alias("accepted"))


def best(text: str | None, languages: tuple[str, ...], encoders: list[zstandard.ZstdCompressor]) -> tuple[str, float, int]:
    """The language whose dictionary encodes ``text`` smallest, and by what share and how many bytes the next is larger."""
    if not text or not languages:
        return UNDETERMINED, 0.0, 0
    sizes = encoded_sizes(text, encoders)
    first = int(sizes.argmin())
    second = np.delete(sizes, first).min(initial=2 * sizes[first])
    return languages[first], float(min(1.0, second / sizes[first] - 1)), int(second - sizes[first])
