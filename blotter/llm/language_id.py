"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts hashed n-grams per language inside each task and sums the counts. The matrix of log
probabilities is broadcast; its size is the number of hash buckets times the number of languages.
Whole batches of texts are scored in numpy, touching only the n-grams that occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 15
SIZES = (2, 3)
#: Characters handled at once.
PIECE_CHARS = 1 << 20
UNKNOWN = "und"


def _grams(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, where each text begins, bucket of every n-gram) for pieces of the list.

    Texts are lower-cased and end with a line feed each; n-grams that cross into the next text are few
    and start with its end.
    """
    first = 0
    while first < len(texts):
        last, held, parts = first, 0, []
        while last < len(texts) and (held < PIECE_CHARS or last == first):
            parts.append("\n" + (texts[last] or "").lower() + "\n")
            held += len(parts[-1])
            last += 1
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        starts = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        buckets = np.zeros((len(codes), len(SIZES)), np.int32)
        for k, size in enumerate(SIZES):
            total = np.full(max(0, len(codes) - size + 1), size, np.uint64)
            for at in range(size):
                total = (total + codes[at : at + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
            buckets[: len(total), k] = (total >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)
        yield first, starts, buckets
        first = last


def _count(languages: list[str]):
    """(language, counts, documents): this task's n-gram counts for each language that it met."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = np.zeros((len(languages), BUCKETS), np.int64), np.zeros(len(languages), np.int64)
        place = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            language = np.array([place[x] for x in batch.column(1).to_pylist()], np.int64)
            documents += np.bincount(language, minlength=len(languages))
            for first, starts, buckets in _grams(batch.column(0).to_pylist()):
                owner = np.repeat(language[first : first + len(starts) - 1], np.diff(starts))
                for k in range(len(SIZES)):
                    counts += np.bincount(owner * BUCKETS + buckets[:, k], minlength=counts.size).reshape(counts.shape)
        met = np.flatnonzero(documents)
        place, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((place, met))), pa.array(np.concatenate((bucket, np.full(len(met), -1)))), pa.array(np.concatenate((counts[place, bucket], documents[met])))],
            names=["language", "bucket", "times"],
        )

    return run


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", most_languages: int = 500) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, log prior, log probability of each bucket and language), learned from every labelled row.

    Rows without a text or language teach nothing. More than most_languages languages are an error, since
    the model would be too large to broadcast.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    languages = sorted(r[0] for r in rows.select("lang").distinct().limit(most_languages + 1).collect())
    if len(languages) > most_languages:
        raise ValueError(f"more than {most_languages} languages")
    counts, documents = np.ones((BUCKETS, len(languages))), np.zeros(len(languages))
    if languages:
        table = rows.mapInArrow(_count(languages), "language long, bucket long, times long").groupBy("language", "bucket").agg(F.sum("times").alias("times")).toArrow()
        language, bucket, times = (table[c].to_numpy() for c in ("language", "bucket", "times"))
        known = bucket >= 0
        documents[language[~known]] = times[~known]
        counts[bucket[known], language[known]] += times[known]
    return languages, np.log(documents / max(1, documents.sum())), np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, prior, weights = model.value
        names = pa.array([*languages, UNKNOWN], pa.string())
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            known = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool) & bool(languages)
            best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
            for first, starts, buckets in _grams(texts) if languages else ():
                total = np.stack([np.add.reduceat(weights[:, k][buckets].sum(axis=1), starts[:-1], dtype=np.float64) for k in range(len(languages))], axis=1) + prior
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                here = slice(first, first + len(starts) - 1)
                best[here], score[here] = odds.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)
            best[~known], score[~known] = len(languages), 0.0
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], names.take(pa.array(best)), pa.array(score)], names=[*batch.schema.names[:-1], "lang_pred", "score"])

    return run


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """The columns of keep, then lang_pred and score, the probability that the model gives it.

    A null text or one without letters is 'und' with score 0, as is every text if no language was learned.
    Long texts count whole.
    """
    rows = docs.select(*[c.alias(name) for name, c in (keep or {}).items()], F.col(text_col).alias("text"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), f"{fields}lang_pred string, score double")


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(id, held_out, lang_pred, score) for every row; a third of the ids, by checksum, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))
    return predict(docs, train(docs.where(~held_out), text_col, lang_col), text_col, {id_col: F.col(id_col), "held_out": held_out})


def identify_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document of a folder."""
    return identify_languages(spark.read.parquet(f"{source_dir}/documents.parquet"))
