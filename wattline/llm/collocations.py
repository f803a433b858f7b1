"""Collocations: phrases whose words stand together far more often than chance would have it.

Frequent phrases are found by dynamic itemset counting. The texts form a cycle of shards.
Words are counted from the first shard on; a longer phrase joins the count as soon as both
phrases that it is made of (all words but the last, all but the first) have reached the
threshold, wherever in the cycle the scan is then, and leaves it after one full cycle. So
phrases of several lengths are counted in one scan, and most word pairs never are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.tables import stored
from wattline.llm.words import Texts, Words, mix, split_words, text_slices

SLICE_BYTES = 4 << 20
PENDING_KEYS = 2 << 20
# Slots that tell from which step on longer phrases may build on a phrase; a power of two.
# Each phrase has two of them, given by the halves of its key.
SLOTS = 1 << 24
KEY_BITS = 52
NEVER = 255
# Phrases that make up at least this share of all words are joined by broadcast: they begin
# or end the most candidates, and there are at most 20,000 of each length.
HOT_PHRASES = 20_000

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_OUTSIDE = _BREAK.copy()
_OUTSIDE[list(b" \t")] = True
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)


@dataclass
class Phrases:
    """The phrases of some texts. ``keys[n - 1][i]`` is a hash of language and the n words
    from word i on, and ``whole[n - 1][i]`` tells whether no break parts them."""

    words: Words
    row: np.ndarray
    keys: list[np.ndarray]
    whole: list[np.ndarray]


def _packed(since: np.ndarray) -> bytes:
    """The slots as they are sent to the executors; most are alike."""
    return zlib.compress(since.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), dtype=np.uint8)


def find_phrases(texts: Texts, salts: np.ndarray, max_words: int) -> Phrases:
    """All phrases of up to ``max_words`` words; ``salts`` holds each text's language hash."""
    words = split_words(texts, outside=_OUTSIDE)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    piece = np.cumsum(_BREAK[texts.data])[words.start] + row
    h = mix(words.hashes() + salts[row])
    keys, whole = [], []
    for size in range(1, max_words + 1):
        n = max(len(h) - size + 1, 0)
        total = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            total += h[k:n + k] * _FACTORS[k]
        keys.append(mix(total) >> np.uint64(64 - KEY_BITS))
        whole.append(piece[:n] == piece[size - 1:][:n])
    return Phrases(words, row, keys, whole)


def _since(since: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The step from which on longer phrases build on each key: the later one of its slots."""
    mask = np.uint64(len(since) - 1)
    return np.maximum(since[(keys & mask).astype(np.int64)],
                      since[((keys >> np.uint64(KEY_BITS // 2)) & mask).astype(np.int64)])


def active_keys(found: Phrases, since: np.ndarray, step: int,
                shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """``begin, keys`` of the occurrences to count in ``step``, by the step their phrase began."""
    for size, (keys, whole) in enumerate(zip(found.keys, found.whole, strict=True)):
        if size == 0:
            begin = np.zeros(len(keys), dtype=np.uint8)
        else:
            parts = _since(since, found.keys[size - 1])
            begin = np.maximum(parts[:-1], parts[1:])
        for b in range(max(0, step - shards + 1), step + 1):
            yield b, keys[whole & (begin == b)]


def _count_step(docs: DataFrame, since: np.ndarray, step: int, shards: int,
                max_words: int) -> DataFrame:
    """``key, n`` of the active phrases in the shard that ``step`` scans.

    The step in which a phrase began stands in the key's upper bits.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_packed(since))

    def rows(parts):
        keys, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    def count(batches):
        since, pending, size = _unpacked(shared.value), [], 0
        for batch in batches:
            salts = batch.column("salt").to_numpy().view(np.uint64)
            for texts in text_slices(batch.column("text"), SLICE_BYTES):
                found = find_phrases(texts, salts[texts.rows], max_words)
                for begin, keys in active_keys(found, since, step, shards):
                    pending.append(keys | np.uint64(begin << KEY_BITS))
                    size += len(keys)
                if size >= PENDING_KEYS:
                    yield rows(pending)
                    pending, size = [], 0
        if pending:
            yield rows(pending)

    shard = F.pmod(F.xxhash64("text"), F.lit(shards)) == step % shards
    return (docs.where(shard).select("text", F.xxhash64("lang").alias("salt"))
            .mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))


def _slots_of(keys: DataFrame, slots: int) -> np.ndarray:
    """Which slots the keys fall into. The driver gets one bit per slot, however many keys."""
    both = F.array("key", F.shiftright("key", KEY_BITS // 2))
    slot = F.col("slot").bitwiseAND(slots - 1)
    maps = (keys.select(F.explode(both).alias("slot"))
            .select(F.shiftright(slot, 15).alias("part"), slot.bitwiseAND(32767).alias("position"))
            .groupBy("part").agg(F.bitmap_construct_agg("position").alias("bits")).collect())
    found = np.zeros((slots >> 15, 32768), dtype=bool)
    for part, bits in maps:
        found[part] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little")
    return found.reshape(-1)


def frequent_slots(docs: DataFrame, threshold: int, max_words: int, shards: int,
                   slots: int = SLOTS) -> np.ndarray:
    """Per slot, the step after which a phrase in it had reached ``threshold``, or ``NEVER``.

    Of each shard only phrases with their share of the threshold are kept, as one that
    reaches it in all has its share in some shard. At the end of its cycle a phrase counts as
    frequent if what was left out could make up for what is missing. So every phrase that
    occurs ``threshold`` times has its slots marked. Some rarer ones do too; that costs time,
    more so when phrases by far outnumber the slots, but loses nothing.
    """
    since = np.full(slots, NEVER, dtype=np.uint8)
    share = -(-threshold // shards)
    counted: list[DataFrame] = []
    for step in range(min(max_words * shards, NEVER)):
        if step >= shards and not ((since <= step) & (since > step - shards)).any():
            break
        counts = _count_step(docs, since, step, shards, max_words)
        counted.append(stored(counts.where(F.col("n") >= share), "phrases"))
        begin = F.shiftright("key", KEY_BITS)
        left_out = (shards - F.col("kept")) * (share - 1)
        running = (reduce(DataFrame.unionByName, counted[-shards:])
                   .where(begin > step - shards)
                   .groupBy("key").agg(F.sum("n").alias("n"), F.count("n").alias("kept"))
                   .where((F.col("n") >= threshold) | (
                       (begin == step - shards + 1) & (F.col("n") + left_out >= threshold))))
        since[_slots_of(running, slots) & (since == NEVER)] = step + 1
    return since


def _texts_of(words: Words, at: np.ndarray, size: int) -> pa.Array:
    """The phrases of ``size`` words that start at the words ``at``, joined by spaces."""
    data = words.texts.data
    ends = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int64)
    each = pa.Array.from_buffers(
        pa.large_string(), len(words.start),
        [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data[~_OUTSIDE[data]]))])
    parts = [each.take(pa.array(at + k)) for k in range(size)]
    return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast("string")


def phrase_counts(docs: DataFrame, threshold: int, max_words: int, shards: int,
                  slots: int = SLOTS) -> DataFrame:
    """``lang, phrase, size, n`` of every phrase that occurs ``threshold`` times or more.

    The last scan counts by text, so two phrases with one hash stay apart. A row of size 0
    and phrase ``''`` holds the number of all words of each language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        _packed(frequent_slots(docs, threshold, max_words, shards, slots)))

    def rows(langs, phrases, size, n):
        return pa.RecordBatch.from_arrays(
            [langs, phrases, pa.array(np.full(len(n), size, dtype=np.int32)),
             pa.array(n.astype(np.int64))], ["lang", "phrase", "size", "n"])

    def count(batches):
        since = _unpacked(shared.value)
        for batch in batches:
            salts = batch.column("salt").to_numpy().view(np.uint64)
            for texts in text_slices(batch.column("text"), SLICE_BYTES):
                langs = batch.column("lang")[texts.rows.start:texts.rows.stop]
                found = find_phrases(texts, salts[texts.rows], max_words)
                yield rows(langs, pa.array([""] * len(texts)), 0, np.diff(found.words.first))
                marked = np.ones(len(found.row) + 1, dtype=bool)
                for size in range(1, max_words + 1):
                    keys = found.keys[size - 1]
                    # A phrase is frequent only if both phrases that it is made of are.
                    marked = (marked[:-1] & marked[1:])[:len(keys)] & found.whole[size - 1] & (
                        _since(since, keys) != NEVER)
                    at = np.flatnonzero(marked)
                    _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                    at = at[first]
                    if len(at):
                        yield rows(langs.take(pa.array(found.row[at])),
                                   _texts_of(found.words, at, size), size, n)

    counted = (docs.select("text", "lang", F.xxhash64("lang").alias("salt"))
               .mapInArrow(count, "lang string, phrase string, size int, n long"))
    return (counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
            .where((F.col("size") == 0) | (F.col("n") >= threshold)))


def _with_count(rows: DataFrame, counts: DataFrame, hot: DataFrame, part: str,
                name: str) -> DataFrame:
    """Adds ``name``, how often the phrase in column ``part`` occurs. All of them do."""
    def found(table):
        return table.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))

    common = F.broadcast(found(hot))
    return (rows.join(common, ["lang", part])
            .unionByName(rows.join(common, ["lang", part], "left_anti")
                         .join(found(counts), ["lang", part])))


def _contained(counts: DataFrame) -> DataFrame:
    """``lang, phrase, around``: the count of the most frequent longer phrase around each."""
    words = F.split("phrase", " ")
    inner = F.expr("""flatten(transform(sequence(2, size - 1), k ->
        transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))""")
    return (counts.where("size > 2").withColumn("words", words)
            .select("lang", F.explode(inner).alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("around")))


def _ranked(rows: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language and their ``rank``.

    Each language is ranked in 64 parts first, so that no task gets more than 64 times ``top``
    rows of it.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    parts = Window.partitionBy("lang", "part").orderBy(*order)
    first = (rows.withColumn("part", part).withColumn("rank", F.row_number().over(parts))
             .where(F.col("rank") <= top).drop("part", "rank"))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top))


def mine_collocations(docs: DataFrame, max_words: int = 3, threshold: int = 10,
                      cover_percent: int = 50, top: int = 2000, shards: int = 2,
                      slots: int = SLOTS) -> DataFrame:
    """The strongest collocations of every language.

    A phrase is two to ``max_words`` words in a row, in lower case (A-Z only), with nothing
    but spaces and tabs between them; ``. , ; : ! ?`` and line breaks end it. With
    ``a`` occurrences of the phrase, ``l`` of its first and ``r`` of its other words, a cut
    scores ``floor(1000000 * a * a / (l * r))``, and the weakest cut counts (on a tie the
    first). Phrases under ``threshold`` occurrences are left out, and so is one of which at
    least ``cover_percent`` in a hundred lie within one and the same longer phrase. ``n`` is
    the number of words of the language.

    A null text counts as empty, a null language as ``und``. Repeated rows count each time.
    Other columns of ``docs`` are ignored. ``shards`` is the number of parts of the cycle;
    ``slots`` bounds the memory in which tasks look up frequent phrases, a byte each.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = stored(phrase_counts(docs, threshold, max_words, shards, slots), "phrase_counts")
    totals = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    every = totals.agg(F.sum("total")).first()[0] or 0
    hot = counts.where((F.col("size") > 0) & (F.col("n") * HOT_PHRASES >= every))

    kept = (counts.where("size > 1").join(_contained(counts), ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < cover_percent * F.col("n")))
            .select("lang", "phrase", "size", F.col("n").alias("a")))
    cuts = (kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - size)")))
    cuts = _with_count(cuts, counts, hot, "left", "l")
    cuts = _with_count(cuts, counts, hot, "right", "r")
    score = F.expr("(CAST(1000000 AS DECIMAL(38, 0)) * a * a) div (CAST(l AS DECIMAL(38, 0)) * r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
              .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"))
    return (_ranked(scored, top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                    F.col("total").alias("n"), "score"))
