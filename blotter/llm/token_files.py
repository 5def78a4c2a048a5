"""Write documents as token ids into compact files, in id order, and read them back.

A file row is a segment: the ids of some whole documents, coded by the range coder, with the documents'
ids and lengths. Segments are numbered in the order of the documents, across all files.
"""

from __future__ import annotations

import functools
import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import words as W
from blotter.llm.id_coder import decode, encode
from blotter.llm.storage import use_checkpoint_folder

#: A segment is closed when it has so many ids; a longer document is a segment of its own.
SEGMENT_IDS = 1 << 22
MOST_IDS = 1 << 16
#: Words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 3_000_000
#: So many new words are encoded as one text, with the word MARK between them.
JOINED_WORDS, MARK = 1000, "0"
#: Signs that often end a word.
SIGNS = (".", ",")
#: A tokenizer with these settings lower-cases texts and encodes runs of letters, digits and runs of signs apart.
RUNS = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}
#: Words that such a tokenizer neither changes nor cuts.
_SETTLED = re.compile("[a-zß-öø-ÿ]+").fullmatch


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that drop white space and never join what it separates, which gives the ids of the whole text.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer, pre_tokenizers

        self.model = Tokenizer.from_str(model)
        if self.model.get_vocab_size() > MOST_IDS:
            raise ValueError(f"the tokenizer has {self.model.get_vocab_size()} ids, files hold at most {MOST_IDS}")
        self.mark = self._ids([MARK])[0][-1]
        settings = json.loads(model)
        self.last = {"": self._last_ids(settings["model"].get("end_of_word_suffix"))}
        for sign in SIGNS:
            self.last[sign] = np.arange(MOST_IDS) == self._ids([sign])[0][-1]
        added = settings.get("added_tokens", [])
        self.by_runs = all(settings.get(k) == v for k, v in RUNS.items()) and not any(x[k] for x in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        self.added = re.compile(b"|".join(re.escape(x["content"].encode()) for x in added) or b"(?!)")
        self.settled = Tokenizer(self.model.model)
        self.settled.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._forget()

    def words(self, column: pa.Array) -> Iterator[W.Words]:
        """The words of a text column; if the tokenizer allows it, in lower case and cut into runs, so that fewer are distinct."""
        return W.words(column, shape=self._runs if self.by_runs else None)

    def _runs(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower-case A-Z, and cut between letters and ASCII signs or digits, but not after an apostrophe, as in 's.

        A letter stays as it is if the next character might be an accent that joins it. So do the tokenizer's added tokens.
        """
        following = np.append(data[1:], np.uint8(0))
        small = data | np.uint8(32)
        letter = small - np.uint8(97) < 26
        lowered = np.where(letter & (following < 0xC4), small, data)
        sign = ~letter & (data < 128)
        ends = letter.copy()
        ends[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # U+00C0 to U+00FF without the signs for times and divided by
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = ends[:-1] & sign[1:] | sign[:-1] & (data[:-1] != 39) & letter[1:]
        for found in self.added.finditer(data.tobytes()):
            a, b = found.span()
            lowered[a:b], cuts[a + 1 : b] = data[a:b], False
        return lowered, cuts

    def _forget(self) -> None:
        """Known words are sorted by hash; word number n, in the order of their coming, has ids[starts[n]:starts[n + 1]]."""
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint16)

    def _last_ids(self, suffix: str | None) -> np.ndarray:
        """By id, whether it ends a run of letters or signs; all false if the tokenizer lacks such ids for some of the 256 bytes."""
        ends = {i: text for text, i in self.model.get_vocab(with_added_tokens=False).items() if suffix and text.endswith(suffix)}
        last = np.zeros(MOST_IDS, bool)
        if sum(len(text) == len(suffix) + 1 for text in ends.values()) >= 256:
            last[list(ends)] = True
        return last

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in order, number of ids of each word).

        Joining saves half the time. Where a word of a part holds the mark itself, its words are encoded one by one.
        """
        return self._joined(words, f" {MARK} ", lambda joined: np.flatnonzero(joined == self.mark), 1, self._ids)

    def _encode_plain(self, words: list[str], sign: str) -> tuple[np.ndarray, np.ndarray]:
        """As _encode for words of letters and then this sign, if any: their last ids show where they end, without marks."""
        return self._joined(words, " ", lambda joined: np.flatnonzero(self.last[sign][joined])[:-1], 0, self._ids)

    def _encode_settled(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As _encode_plain for words that the tokenizer neither changes nor cuts: only its model has work to do."""
        return self._joined(words, " ", lambda joined: np.flatnonzero(self.last[""][joined])[:-1], 0, functools.partial(self._ids_by, self.settled))

    def _joined(self, words: list[str], between: str, borders: Callable[[np.ndarray], np.ndarray], width: int, encode: Callable[[list[str]], list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in parts; borders finds the ids between words (width 1) or the last id of each word but one (width 0)."""
        parts = [words[i : i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        ids, sizes = [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)]
        for part, joined in zip(parts, encode([between.join(part) for part in parts])):
            found = borders(joined)
            if len(found) == len(part) - 1:
                ids.append(np.delete(joined, found) if width else joined)
                sizes.append(np.diff(found, prepend=-1, append=len(joined) - 1 + width) - width)
            else:
                own = encode(part)
                ids += own
                sizes.append(np.array([len(x) for x in own], np.int64))
        return np.concatenate(ids), np.concatenate(sizes)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return self._ids_by(self.model, texts)

    def _ids_by(self, model, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint16) for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    def _kind(self, word: str) -> int:
        if self.by_runs and _SETTLED(word):
            return 0
        if word.isalpha():
            return 1
        if word[-1] in SIGNS and word[:-1].isalpha():
            return 2 + SIGNS.index(word[-1])
        return 2 + len(SIGNS) + (MARK in word)

    def __call__(self, piece: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all documents of the piece in order, number of ids of each document)."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        coded = pa.array(piece.hashes).dictionary_encode()
        wanted, word = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        order = np.argsort(wanted)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        wanted, word = wanted[order], rank[word]
        first = np.empty(len(wanted), np.int64)
        first[word] = np.arange(len(word))  # any place of the word will do
        at = np.searchsorted(self.known, wanted)
        fresh = np.ones(len(wanted), bool)
        inside = at < len(self.known)
        fresh[inside] = self.known[at[inside]] != wanted[inside]
        new = np.flatnonzero(fresh)
        if len(new):
            data = piece.data.tobytes()
            texts = [data[a:b].decode() for a, b in zip(piece.starts[first[new]].tolist(), piece.ends[first[new]].tolist())]
            # Settled words, plain words by their sign, then others; words with the mark come last, so that they share few parts with others.
            ends = ("", *SIGNS)
            kind = np.array([self._kind(x) for x in texts])
            order = np.argsort(kind, kind="stable")
            texts, edges = [texts[i] for i in order.tolist()], np.searchsorted(kind[order], np.arange(len(ends) + 2)).tolist()
            found = [self._encode_settled(texts[: edges[1]])] + [self._encode_plain(texts[a:b], end) for end, a, b in zip(ends, edges[1:], edges[2:])] + [self._encode(texts[edges[-1] :])]
            ids, sizes = (np.concatenate(x) for x in zip(*found))
            number = np.empty(len(new), np.int64)
            number[order] = len(self.known) + np.arange(len(new))
            before = at[new]
            self.known, self.number = np.insert(self.known, before, wanted[new]), np.insert(self.number, before, number)
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(sizes)))
            self.ids = np.concatenate((self.ids, ids))
            at += np.cumsum(fresh) - fresh
        number = self.number[at]
        starts = self.starts[number]
        sizes = (self.starts[number + 1] - starts)[word]
        ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(sizes)))
        ids = self.ids[np.repeat(starts[word] - ends[:-1], sizes) + np.arange(ends[-1])] if len(word) else np.zeros(0, np.uint16)
        return ids, np.diff(ends[piece.offsets])


@functools.lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    """The encoder of this worker process; it lasts longer than a task, so that the next one knows the common words."""
    return WordEncoder(model)


def _segments(model, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model.value)
        part, number, held, count = None, 0, [], 0

        def close() -> pa.RecordBatch:
            nonlocal number, held, count
            names, sizes, ids = (np.concatenate(x) for x in zip(*held))
            row = part, number, len(ids), names.astype("<i8").tobytes(), sizes.astype("<i8").tobytes(), encode(ids)
            number, held, count = number + 1, [], 0
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["part", "number", "n_ids", "doc_ids", "lengths", "blocks"])

        for batch in batches:
            if batch.num_rows:
                part = batch.column(0)[0].as_py()
            names = batch.column(1).to_numpy()
            for piece in encoder.words(batch.column(2)):
                ids, sizes = encoder(piece)
                ends = np.cumsum(sizes + 1) - 1
                whole = np.full(len(ids) + len(sizes), end_id, np.int64)
                inside = np.ones(len(whole), bool)
                inside[ends] = False
                whole[inside] = ids
                held.append((names[piece.first : piece.first + len(sizes)], sizes + 1, whole))
                count += len(whole)
                if count >= SEGMENT_IDS:
                    yield close()
        if held:
            yield close()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> None:
    """Encode every text, whole, and write the ids under path, a folder that must not exist.

    Documents go in ascending order of their ids, which are whole numbers; rows without an id are left out, rows
    with equal ids all stay. Each document ends with end_id; a null or empty text has nothing else. tokenizer
    is the file of a tokenizer that drops white space, with fewer than 65,536 ids.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = rows.repartitionByRange("id").sortWithinPartitions("id").select(F.spark_partition_id().alias("part"), "id", "text")
    rows.mapInArrow(_segments(model, end_id), "part long, number long, n_ids long, doc_ids binary, lengths binary, blocks binary").write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, names, lengths, blocks in zip(*(c.to_pylist() for c in batch.columns)):
            names, lengths, ids = np.frombuffer(names, "<i8"), np.frombuffer(lengths, "<i8"), decode(blocks).astype("<u4")
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array(begin + ends - lengths), pa.array(lengths), pa.array([zlib.crc32(ids[e - n : e]) for e, n in zip(ends, lengths)], pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the decoded ids; start counts all ids before it."""
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before().orderBy("part")), F.lit(0)).alias("begin"))  # a row per task that wrote
    starts = files.select("part", "number", "n_ids").join(F.broadcast(parts), "part").select("part", "number", (F.col("begin") + F.coalesce(F.sum("n_ids").over(before("part").orderBy("number")), F.lit(0))).alias("begin"))
    return files.join(F.broadcast(starts), ["part", "number"]).select("begin", "doc_ids", "lengths", "blocks").mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents of a folder as token files in the checkpoint folder and read them back."""
    use_checkpoint_folder(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/tokens-{uuid.uuid4()}"
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_index(spark, path)
