"""Language-model scores from a class-based bigram model (Brown clustering).

Every word belongs to a class. The probability of a word is that of its class after the
class before it, times that of the word in its class. Exchange clustering finds the classes:
it moves one unit at a time to the class that raises the likelihood most. It starts on the
driver with few units: the most frequent words, and groups of all others by their endings.
Then Spark counts the classes before and after every word, and moves each word that occurs
``MIN_SEEN`` times to the class that suits its own contexts best. Rarer and unknown words keep
the class of their ending.

Word classes are looked up in a table of ``2 ** SLOT_BITS`` bytes, by a hash. Words that share
a slot share a class; that is rare below some millions of words.

The counts of frequent words are small enough to broadcast. Those of all others stay in
tables: their occurrences are shuffled by word, and each document gets back a sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.tables import stored
from wattline.llm.words import Words, split_words, text_slices

ADDED = 0.1
FREQUENT_WORDS = 1 << 16
OWN_UNITS = 512
ENDINGS = 256
CLASSES = 32
TOKENS_TOGETHER = 1 << 22
SALTS = 64
SLOT_BITS = 24
MIN_SEEN = 3
ROUNDS = 2
CONTEXT_TOKENS = 1 << 21

_NO_CLASS = 255
_END = OWN_UNITS + ENDINGS
_UNITS = _END + 1


def _entropy_term(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(pairs: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """The class of each unit, from counts of adjacent units (``pairs[before, after]``).

    Starts from classes dealt out by frequency and moves units, the most frequent first,
    as long as moves raise the likelihood of the class bigrams.
    """
    n = len(pairs)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    home = np.empty(n, dtype=np.int64)
    home[order] = np.arange(n) % classes
    table = np.zeros((classes, classes))
    np.add.at(table, (home[:, None], home[None]), pairs)
    diagonal = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for u in order:
            after = np.bincount(home, weights=pairs[u], minlength=classes)
            before = np.bincount(home, weights=pairs[:, u], minlength=classes)
            own, a = pairs[u, u], home[u]
            if not after.any() and not before.any():
                continue
            table[a] -= after
            table[:, a] -= before
            table[a, a] += own
            after[a] -= own
            before[a] -= own
            now = _entropy_term(table)
            rows = _entropy_term(table + after[None]) - now
            columns = _entropy_term(table + before[:, None]) - now
            corner = _entropy_term(table[diagonal, diagonal] + after + before + own) - \
                now[diagonal, diagonal]
            gain = rows.sum(axis=1) + columns.sum(axis=0) + corner - \
                rows[diagonal, diagonal] - columns[diagonal, diagonal]
            for total, more in ((table.sum(axis=1), after.sum() + own),
                                (table.sum(axis=0), before.sum() + own)):
                gain -= _entropy_term(total + more) - _entropy_term(total)
            b = int(np.argmax(gain))
            if gain[b] <= gain[a] + 1e-9:
                b = a
            table[b] += after
            table[:, b] += before
            table[b, b] += own
            moved += b != a
            home[u] = b
        if not moved:
            break
    return home


def class_steps(pairs: np.ndarray, kinds: np.ndarray, home: np.ndarray) -> np.ndarray:
    """For each class and the next: log10 of the transition's probability, less log10 of the
    total that word counts of the next class are divided by.

    ``kinds`` counts the different words of each unit. Transitions are smoothed by the
    classes' own shares, weighed as one occurrence for each class.
    """
    n = int(home.max()) + 1
    table = np.zeros((n, n))
    np.add.at(table, (home[:, None], home[None]), pairs)
    size = table.sum(axis=0)
    share = (size + 1) / (size.sum() + n)
    chance = (table + n * share) / (table.sum(axis=1, keepdims=True) + n)
    within = size + ADDED * (np.bincount(home, weights=kinds, minlength=n) + 1)
    return np.log10(chance) - np.log10(within)[None]


@dataclass
class Lexicon:
    """Hashes of the frequent words in ascending order, and the unit of each (-1: by ending)."""

    hashes: np.ndarray
    units: np.ndarray

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word its hash, its place in the lexicon (-1: none) and its unit."""
        h = words.hashes()
        data, end = words.texts.data.astype(np.int64), words.end
        before = np.where(end - words.start > 1, data[end - 2], 0) if len(end) else end
        unit = OWN_UNITS + (data[end - 1] * 31 + before * 7) % ENDINGS
        if not len(self.hashes):
            return h, np.full(len(h), -1), unit
        at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
        at = np.where(self.hashes[at] == h, at, -1)
        own = np.where(at >= 0, self.units[at], -1)
        return h, at, np.where(own >= 0, own, unit)


@dataclass
class WordClasses:
    """The class of each slot of word hashes (``_NO_CLASS``: that of the word's unit)."""

    slots: np.ndarray
    home: np.ndarray

    def of(self, hashes: np.ndarray, units: np.ndarray) -> np.ndarray:
        own = self.slots[_slot(hashes)]
        return np.where(own == _NO_CLASS, self.home[units], own)

    @property
    def end(self) -> int:
        return int(self.home[_END])


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _with_ends(values: np.ndarray, words: Words, end) -> np.ndarray:
    """One value for each token: those of the words, and ``end`` after each text."""
    return np.insert(values, words.first[1:], end)


def frequent_words(docs: DataFrame) -> Lexicon:
    """About the ``FREQUENT_WORDS`` most frequent words of the training documents.

    Tasks report what occurs at least four times in a few million tokens. Which words are
    picked here decides where they are counted; every word is counted all the same.
    """
    def report(held: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts >= 4
        return pa.RecordBatch.from_arrays(
            [pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["word", "n"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                held.append(split_words(texts).hashes())
                n += len(held[-1])
                if n >= TOKENS_TOGETHER:
                    yield report(held)
                    held, n = [], 0
        if held:
            yield report(held)

    top = (docs.where("NOT held_out").select("text").mapInArrow(find, "word long, n long")
           .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word")
           .limit(FREQUENT_WORDS).toPandas())
    hashes = top["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    units = np.where(np.arange(len(hashes)) < OWN_UNITS, np.arange(len(hashes)), -1)
    return Lexicon(hashes[order], units[order])


def _count(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One pass over all tokens: ``kind, key, doc, n, unit, held_out, row``.

    ``rare``: how often a document holds a word outside the lexicon. ``frequent``: counts of
    a lexicon word in the training documents of a task. ``pairs``: a task's counts of the
    units that follow the unit ``key``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def rows(kind: str, size: int, **columns: pa.Array) -> pa.RecordBatch:
        types = {"key": pa.int64(), "doc": pa.int64(), "n": pa.int64(), "unit": pa.int32(),
                 "held_out": pa.bool_(), "row": pa.binary()}
        return pa.RecordBatch.from_arrays(
            [pa.array([kind]).take(pa.array(np.zeros(size, dtype=np.int64))),
             *[columns[c] if c in columns else pa.nulls(size, t) for c, t in types.items()]],
            ["kind", *types])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        frequent = np.zeros(len(known.hashes), dtype=np.int64)
        frequent_unit = np.zeros(len(known.hashes), dtype=np.int32)
        pairs = np.zeros(_UNITS * _UNITS, dtype=np.int64)
        for batch in batches:
            ids = batch.column("doc_id")
            held = batch.column("held_out").to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column("text")):
                words = split_words(texts)
                h, at, unit = known.look_up(words)
                out = held[texts.rows]
                doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
                frequent += np.bincount(at[(at >= 0) & ~out[doc]], minlength=len(frequent))
                frequent_unit[at[at >= 0]] = unit[at >= 0]

                sequence = _with_ends(unit, words, _END)
                trained = _with_ends(~out[doc], words, ~out)
                step = np.concatenate([[_END], sequence[:-1]]) * _UNITS + sequence
                pairs += np.bincount(step[trained], minlength=len(pairs))

                rare = np.flatnonzero(at < 0)
                order = rare[np.lexsort((h[rare], doc[rare]))]
                if len(order):
                    new = np.ones(len(order), dtype=bool)
                    new[1:] = (h[order][1:] != h[order][:-1]) | (doc[order][1:] != doc[order][:-1])
                    first = np.flatnonzero(new)
                    which = order[first]
                    yield rows("rare", len(which), key=pa.array(h[which].view(np.int64)),
                               doc=ids[texts.rows].take(pa.array(doc[which])),
                               n=pa.array(np.diff(np.append(first, len(order)))),
                               unit=pa.array(unit[which].astype(np.int32)),
                               held_out=pa.array(out[doc[which]]))
        some = np.flatnonzero(frequent)
        yield rows("frequent", len(some), key=pa.array(known.hashes[some].view(np.int64)),
                   n=pa.array(frequent[some]), unit=pa.array(frequent_unit[some]))
        table = pairs.reshape(_UNITS, _UNITS)
        some = np.flatnonzero(table.any(axis=1))
        yield rows("pairs", len(some), key=pa.array(some),
                   row=pa.array([table[u].tobytes() for u in some], pa.binary()))

    return docs.mapInArrow(count, "kind string, key long, doc long, n long, unit int, "
                                  "held_out boolean, row binary")


def _summed_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Adds up the packed count rows of each ``key``, holding one sum for each."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, row in zip(batch.column("key").to_pylist(), batch.column("row").to_pylist(),
                                strict=True):
                sums[key] = sums.get(key, 0) + np.frombuffer(row, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()),
             pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["key", "row"])

    return rows.repartition(*keys).select("key", "row").mapInArrow(add, "key long, row binary")


def class_preferences(table: np.ndarray) -> np.ndarray:
    """What one occurrence next to a class adds to the log-likelihood of each class.

    The first half of the rows is for the class before the word, the second for the one after.
    ``table[before, after]`` counts adjacent classes and stays fixed while words move.
    """
    joint = np.log(table + 1)
    before = joint - np.log(table.sum(axis=0) + len(table))[None]
    after = joint.T - np.log(table.sum(axis=1) + len(table))[None]
    return np.concatenate([before, after])


def _class_sequences(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, classes: WordClasses
                     ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slots (ends: -1) and classes of all tokens, one slice of texts at a time."""
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            words = split_words(texts)
            h, _, unit = lexicon.look_up(words)
            yield (_with_ends(_slot(h), words, -1),
                   _with_ends(classes.of(h, unit).astype(np.int64), words, classes.end))


def _class_pairs(docs: DataFrame, shared) -> np.ndarray:
    """How often each class follows each other one in the training documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, classes = shared.value
        table = np.zeros(CLASSES * CLASSES, dtype=np.int64)
        for _, sequence in _class_sequences(batches, lexicon, classes):
            before = np.concatenate([[classes.end], sequence[:-1]])
            table += np.bincount(before * CLASSES + sequence, minlength=len(table))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table))), pa.array(table)],
                                         ["pair", "n"])

    table = np.zeros(CLASSES * CLASSES, dtype=np.int64)
    for pair, n in (docs.where("NOT held_out").select("text").mapInArrow(count, "pair long, n long")
                    .groupBy("pair").agg(F.sum("n")).collect()):
        table[pair] = n
    return table.reshape(CLASSES, CLASSES)


def _move_words(docs: DataFrame, shared, table: np.ndarray) -> np.ndarray:
    """The best class of each slot by the contexts of its words in the training documents."""
    contexts = 2 * CLASSES

    def report(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array((keys // contexts).astype(np.int32)),
             pa.array((keys % contexts).astype(np.int16)), pa.array(counts)],
            ["slot", "context", "n"])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, classes = shared.value
        held, n = [], 0
        for slots, sequence in _class_sequences(batches, lexicon, classes):
            word = slots >= 0
            before = np.concatenate([[classes.end], sequence[:-1]])[word]
            after = np.append(sequence[1:], classes.end)[word]
            held += [slots[word] * contexts + before, slots[word] * contexts + CLASSES + after]
            n += len(slots)
            if n >= CONTEXT_TOKENS:
                yield report(held)
                held, n = [], 0
        if held:
            yield report(held)

    preferences = class_preferences(table)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def best(rows: np.ndarray) -> pa.RecordBatch:
            slots, place = np.unique(rows[0], return_inverse=True)
            seen = np.bincount(place * contexts + rows[1], weights=rows[2],
                               minlength=len(slots) * contexts).reshape(-1, contexts)
            often = seen.sum(axis=1) >= 2 * MIN_SEEN
            chosen = np.argmax(seen[often] @ preferences, axis=1)
            return pa.RecordBatch.from_arrays(
                [pa.array([slots[often].astype(np.int32).tobytes()], pa.binary()),
                 pa.array([chosen.astype(np.uint8).tobytes()], pa.binary())], ["slots", "classes"])

        rest = np.empty((3, 0), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy().astype(np.int64)
                                                   for c in batch.columns])], axis=1)
            if rows.shape[1]:
                cut = np.searchsorted(rows[0], rows[0, -1])
                last = np.bincount(rows[1, cut:], weights=rows[2, cut:], minlength=contexts)
                some = np.flatnonzero(last)
                rest = np.stack([np.full(len(some), rows[0, -1]), some,
                                 last[some].astype(np.int64)])
                yield best(rows[:, :cut])
        yield best(rest)

    seen = (docs.where("NOT held_out").select("text")
            .mapInArrow(look, "slot int, context short, n long"))
    moved = np.full(1 << SLOT_BITS, _NO_CLASS, dtype=np.uint8)
    for slots, classes in (seen.repartition("slot").sortWithinPartitions("slot")
                           .mapInArrow(choose, "slots binary, classes binary").collect()):
        moved[np.frombuffer(slots, dtype=np.int32)] = np.frombuffer(classes, dtype=np.uint8)
    return moved


def _kinds(words: DataFrame, shared) -> np.ndarray:
    """How many of the different ``words`` (``key, unit``) each class has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, classes = shared.value
        found = np.zeros(CLASSES, dtype=np.int64)
        for batch in batches:
            found += np.bincount(classes.of(batch.column("key").to_numpy().view(np.uint64),
                                            batch.column("unit").to_numpy()), minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(found)],
                                         ["class", "n"])

    kinds = np.zeros(CLASSES, dtype=np.int64)
    for c, n in (words.select("key", "unit").mapInArrow(count, "class long, n long")
                 .groupBy("class").agg(F.sum("n")).collect()):
        kinds[c] = n
    return kinds


def score_documents(docs: DataFrame, held_out: str = "crc32(CAST(doc_id AS STRING)) % 10 = 0"
                    ) -> DataFrame:
    """Log10 probabilities of every whole text under two models of the training documents.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (single words) and ``score`` (class
    bigrams). ``doc_id`` is a whole number. Words are lower-cased (A-Z); both models add
    ``ADDED`` to each word's count and keep the share of one more word for unseen ones. A null
    text is empty and has only its end. Documents for which the SQL condition ``held_out`` is
    true are scored but not learned from; a null condition counts as false. Repeated rows are
    learned from and scored one by one. Where different texts share an id, or have none, the
    scores of their rare words are shared out by number. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text",
                       F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    lexicon = frequent_words(docs)
    counted = stored(_count(docs, lexicon), "word-counts")

    pairs = np.zeros((_UNITS, _UNITS), dtype=np.int64)
    packed = counted.where("kind = 'pairs'").withColumn(
        "salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)))
    for key, row in _summed_rows(_summed_rows(packed, "key", "salt"), "key").collect():
        pairs[key] = np.frombuffer(row, dtype=np.int64)

    by_word = Window.partitionBy("key")
    learned = F.when(F.col("held_out"), 0).otherwise(F.col("n"))
    rare = stored(counted.where("kind = 'rare'")
                  .withColumn("c", F.sum(learned).over(by_word))
                  .withColumn("first", F.row_number().over(by_word.orderBy("doc")) == 1)
                  .withColumn("key", F.when(F.col("first"), F.col("key")))
                  .select("doc", "n", "c", "unit", "key"), "rare-words")

    frequent = np.zeros(len(lexicon.hashes), dtype=np.int64)
    units = np.zeros(len(lexicon.hashes), dtype=np.int64)
    for key, n, unit in (counted.where("kind = 'frequent'").groupBy("key")
                         .agg(F.sum("n"), F.min("unit")).collect()):
        at = np.searchsorted(lexicon.hashes, np.int64(key).view(np.uint64))
        frequent[at], units[at] = n, unit
    ends = int(pairs[:, _END].sum())
    total = int(pairs.sum())

    home = exchange_clusters(pairs, CLASSES)
    table = np.zeros((CLASSES, CLASSES), dtype=np.int64)
    np.add.at(table, (home[:, None], home[None]), pairs)
    classes = WordClasses(np.full(1 << SLOT_BITS, _NO_CLASS, dtype=np.uint8), home)
    broadcast = docs.sparkSession.sparkContext.broadcast
    shared = broadcast((lexicon, classes))
    for _ in range(ROUNDS):
        classes = WordClasses(_move_words(docs, shared, table), home)
        shared = broadcast((lexicon, classes))
        table = _class_pairs(docs, shared)

    kinds = _kinds(rare.where("key IS NOT NULL AND c > 0"), shared)
    seen_words = frequent > 0
    kinds += np.bincount(classes.of(lexicon.hashes[seen_words], units[seen_words]),
                         minlength=CLASSES)
    kinds[classes.end] += ends > 0
    model = broadcast((frequent, ends, class_steps(table, kinds, np.arange(CLASSES))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, classes = shared.value
        seen, n_ends, steps = model.value
        seen = np.append(seen, 0)
        own_score = np.append(np.log10(seen[:-1] + ADDED), 0.0)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = split_words(texts)
                h, at, unit = known.look_up(words)
                sequence = _with_ends(classes.of(h, unit), words, classes.end)
                before = np.concatenate([[classes.end], sequence[:-1]])
                starts = words.first[:-1] + np.arange(len(texts))
                parts = (_with_ends((seen[at] > 0).astype(np.int64), words, int(n_ends > 0)),
                         _with_ends((at < 0).astype(np.int64), words, 0),
                         _with_ends(own_score[at], words, np.log10(n_ends + ADDED)),
                         steps[before, sequence])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[texts.rows], batch.column("held_out")[texts.rows],
                     pa.array(np.diff(words.first) + 1),
                     *[pa.array(np.add.reduceat(p, starts)) for p in parts]],
                    ["doc_id", "held_out", "n_tokens", "known", "rare", "words", "classes"])

    scored = docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, known long, "
                                    "rare long, words double, classes double")
    rest = rare.groupBy("doc").agg(
        F.sum("n").alias("all_rare"),
        F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10(F.col("c") + ADDED)).alias("more_words"))
    share = F.col("rare") / F.col("all_rare")  # below 1 only for a repeated id
    words = F.col("words") + F.coalesce(F.col("more_words") * share, F.lit(0.0))
    known = F.col("known") + F.coalesce(F.round(F.col("more_known") * share), F.lit(0))
    per_token = float(np.log10(total + ADDED * (int(kinds.sum()) + 1)))
    return scored.join(rest, F.col("doc_id").eqNullSafe(F.col("doc")), "left").select(
        "doc_id", "held_out", "n_tokens",
        known.cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * per_token).alias("base_score"),
        (words + F.col("classes")).alias("score"))
