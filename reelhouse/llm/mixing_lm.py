"""A language model that mixes bit predictors, trained and applied on Spark.

A text is a row of bits, and the mix predicts each of them. Several predictors each count the
bits that followed a context. A gate picks a set of weights by how well the contexts are known;
the weighted predictions are added in the logistic domain. The weights are learned online on the
training words, each occurrence being predicted without itself, and a last table corrects the
mixed prediction by what followed it so far. A text's probability is the product of its bits'.

A word's first bit tells whether it is new. A known word goes on with the bits of its number;
words are numbered by falling frequency. The contexts are the bits so far, alone and after the
word before. A new word either repeats one of the text's earlier new words or is spelled byte by
byte. There the contexts are the last one, two or three bytes, the whole beginning of the word,
or no byte at all, hashed into tables of fixed size.

Neither numbers nor spelling need more than a word and the one before it, so each distinct pair
of neighbouring words and each distinct new word is scored once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import land
from reelhouse.llm.words import bring_back, distinct_words, expand, index_words, read_places, squeeze

ORDERS = 5
BITS = 19
SLOTS = 1 << BITS
PARTS = 32
GATES, LEVELS = 64, 33
#: Ends a word; on its own it is the end of a text.
END = b" "
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
MIX, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Bytes that are handled at once.
GROUP = 1 << 20
#: First weights of the predictions of a number's bits: by the bits so far, and by the word before too.
FIRST = (0.3, 0.7)
#: Occurrences for which the shorter context's prediction counts in the longer one.
PRIOR = 2.0
#: Training words for each of the parts into which the pairs of words are dealt.
PART_WORDS = 1 << 20
#: Steps of a word's score, in which scores travel.
GRAIN = 1 << 13
#: A pair's key holds either word in half of its bits.
HALF = np.uint64(32)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """How many words each text has, its end included, and the lower-case words of all texts."""
    rows = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    text = np.frombuffer(b" . ".join([*rows, b""]).translate(LOWER), np.uint8)  # a dot stands for each end
    inside = (text != 32) & ((text < 9) | (text > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    ends = np.searchsorted(edges[::2], np.cumsum([len(t) + 3 for t in rows], dtype=np.int64) - 2)
    starts = np.r_[0, np.cumsum(edges[1::2] - edges[::2])].astype(np.int32)
    letters = text[inside]
    letters[starts[ends]] = ord(END)
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(letters)])
    return np.diff(ends, prepend=-1), words.dictionary_encode()


def contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the spelled words, the word of each byte, and the table place of each context (5 rows)."""
    spelled = [w if w == END else w + END for w in words]
    size = np.fromiter(map(len, spelled), np.int64, len(spelled))
    text = np.frombuffer(b"".join(spelled), np.uint8)
    word = np.repeat(np.arange(len(words)), size)
    start = np.repeat(np.cumsum(size) - size, size)
    at, out = np.arange(len(text)), np.zeros((ORDERS, len(text)), np.uint64)
    for back in (1, 2, 3):
        before = np.where(at - back >= start, text[np.maximum(at - back, 0)].astype(np.uint64) + np.uint64(1), np.uint64(0))
        out[back] = out[back - 1] * SPREAD + before * MIX
    # The whole beginning: hashes grow along the text and what lies before the word is taken off.
    letter = (text.astype(np.uint64) + np.uint64(1)) * SPREAD
    letter ^= letter >> np.uint64(29)
    depth = (at - start).astype(np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(letter * (depth * MIX | np.uint64(1)), dtype=np.uint64)]
    out[4] = (sums[at] - sums[start]) * MIX + depth
    out += (np.arange(ORDERS, dtype=np.uint64) * SPREAD)[:, None]
    out = (out ^ out >> np.uint64(31)) * MIX
    return text.astype(np.int64), word, ((out ^ out >> np.uint64(29)) * SPREAD >> np.uint64(64 - BITS)).astype(np.int64)


def spell(text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits of all bytes: the bits before it as a number, and its value.

    The number, combined with a context's place, gives the place of the bit's counts; so a
    byte's bits lie close together.
    """
    for k in range(8):
        yield 1 << k | text >> (8 - k), text >> (7 - k) & 1


def evidence(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From counts of zeros and ones (2, orders, ...): each order's prediction, and the gate."""
    known = np.minimum(np.log2(counts[:, 3:].sum(0) + 1), 7).astype(np.int64)
    return np.log((counts[1] + 0.05) / (counts[0] + 0.05)), known


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and counts, about ``GROUP`` bytes at a time."""
    words: list[bytes] = []
    counts: list[int] = []
    held = 0
    for batch in batches:
        for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words.append(word)
            counts.append(n)
            held += len(word) + 1
            if held >= GROUP:
                yield words, np.array(counts, float)
                words, counts, held = [], [], 0
    if words:
        yield words, np.array(counts, float)


@dataclass
class Mixer:
    """Weights by gate, and the table that refines mixed predictions."""

    weights: np.ndarray
    seen: np.ndarray
    ones: np.ndarray

    @classmethod
    def new(cls, first: tuple[float, ...] = (0.3,) * ORDERS) -> Mixer:
        level = 1 / (1 + np.exp(-(np.arange(LEVELS) - LEVELS // 2) / 2))
        return cls(np.tile(np.array(first), (GATES, 1)), np.full((GATES, LEVELS), 8.0), np.tile(8.0 * level, (GATES, 1)))

    def mix(self, inputs: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, ...]:
        """Gate, cell of the refining table, and mixed probability of a one."""
        gate = known[1] * 8 + known[0]
        total = np.zeros(len(gate), np.float32)
        for weights, values in zip(self.weights.T.astype(np.float32), inputs):
            total += np.take(weights, gate) * values
        total = np.clip(total, -16, 16)
        level = np.clip(np.rint(2 * total) + LEVELS // 2, 0, LEVELS - 1).astype(np.int64)
        return gate, gate * LEVELS + level, 1 / (1 + np.exp(-total))

    def predict(self, inputs: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Refined probability of a one."""
        _, cell, mixed = self.mix(inputs, known)
        return (mixed + np.take(self.ones / self.seen, cell)) / 2

    def learn(self, inputs: np.ndarray, known: np.ndarray, bit: np.ndarray, weight: np.ndarray, rate: float) -> None:
        gate, cell, mixed = self.mix(inputs, known)
        seen = np.bincount(cell, weight, GATES * LEVELS).reshape(GATES, LEVELS)
        total, error = np.maximum(seen.sum(1), 1e-9), weight * (bit - mixed)
        for k in range(len(inputs)):
            self.weights[:, k] += rate * np.bincount(gate, error * inputs[k], GATES) / total
        self.seen += seen
        self.ones += np.bincount(cell, weight * bit, GATES * LEVELS).reshape(GATES, LEVELS)


def count_bits(vocabulary: DataFrame) -> np.ndarray:
    """Counts (bit, order, slot) over all words; the tables' size doesn't grow with the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((ORDERS, 2 * SLOTS))
        for words, n in groups(batches):
            text, word, at = contexts(words)
            for start in range(0, len(text), GROUP // 4):
                some = slice(start, start + GROUP // 4)
                place, times = np.stack([bit << BITS | node for node, bit in spell(text[some])]), np.tile(n[word[some]], 8)
                for order in range(ORDERS):
                    table[order] += np.bincount((at[order, some] ^ place).ravel(), times, 2 * SLOTS)
        table = table.reshape(ORDERS, 2, SLOTS).swapaxes(0, 1)
        for part, values in enumerate(np.split(table.astype(np.float32).ravel(), PARTS)):
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([values.tobytes()])], ["part", "data"])

    def add(parts: Iterator[pa.RecordBatch]) -> pa.Table:
        total, part = 0.0, 0
        for batch in parts:
            part = batch.column(0)[0].as_py()
            for data in batch.column(1):
                total = total + np.frombuffer(data.as_py(), np.float32)
        return pa.table({"part": pa.array([part], pa.int32()), "data": [total.tobytes()]})

    parts = vocabulary.mapInArrow(run, "part int, data binary").groupBy("part").applyInArrow(lambda t: add(iter(t.to_batches())), "part int, data binary")
    rows = sorted(parts.collect(), key=lambda r: r["part"])
    if not rows:
        return np.zeros((2, ORDERS, SLOTS), np.float32)
    return np.concatenate([np.frombuffer(r["data"], np.float32) for r in rows]).reshape(2, ORDERS, SLOTS)


def learn_mixer(vocabulary: DataFrame, table, rate: float = 0.05, step: int = 8192) -> Mixer:
    """Learn weights online in each task over its words, and average them over the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, start = Mixer.new(), Mixer.new()
        both = np.ascontiguousarray(np.moveaxis(table.value, 0, 2)).view(np.complex64)[..., 0]  # a slot's two counts are read at once
        for words, n in groups(batches):
            text, word, places = contexts(words)
            for node, bit in spell(text):
                for at in range(0, len(bit), step):
                    part = slice(at, at + step)
                    slots = places[:, part] ^ node[part]
                    counts = np.stack([np.take(both[o], slots[o]) for o in range(ORDERS)])
                    counts = np.stack([counts.real, counts.imag])
                    counts -= np.stack([1 - bit[part], bit[part]])[:, None].astype(np.float32)  # the occurrence that is predicted
                    mixer.learn(*evidence(np.maximum(counts, 0)), bit[part], n[word[part]], rate)
        seen, ones = mixer.seen - start.seen, mixer.ones - start.ones
        yield pa.record_batch([pa.array([x.astype(float).tobytes()]) for x in (mixer.weights, seen, ones)], ["weights", "seen", "ones"])

    out, share = Mixer.new(), np.full((GATES, 1), 1e-9)
    total = out.weights * share
    for row in vocabulary.mapInArrow(run, "weights binary, seen binary, ones binary").collect():
        weights, seen, ones = (np.frombuffer(x) for x in row)
        seen, ones = seen.reshape(GATES, LEVELS), ones.reshape(GATES, LEVELS)
        total, share = total + weights.reshape(GATES, ORDERS) * seen.sum(1, keepdims=True), share + seen.sum(1, keepdims=True)
        out.seen, out.ones = out.seen + seen, out.ones + ones
    out.weights = total / share
    return out


def score_words(vocabulary: DataFrame, table, mixer: Mixer) -> DataFrame:
    """``word, n, score``: the base-10 logarithm of each word's probability."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs, known = evidence(table.value)
        for words, n in groups(batches):
            text, word, at = contexts(words)
            score = np.zeros(len(text))
            for node, bit in spell(text):
                at_bit = at ^ node
                predictions = [np.take(inputs[o], at_bit[o]) for o in range(ORDERS)]
                one = mixer.predict(predictions, [np.take(known[o - 3], at_bit[o]) for o in (3, 4)])
                score += np.log10(np.where(bit == 1, one, 1 - one))
            score = np.bincount(word, score, len(words))
            yield pa.record_batch([pa.array(words, pa.binary()), pa.array(n.astype(np.int64)), pa.array(score)], ["word", "n", "score"])

    return vocabulary.mapInArrow(run, "word binary, n long, score double")


def number_words(vocabulary: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``word, n, mark``: the words numbered from 1 by falling frequency, and how many occur ``n`` times.

    The second result has a row ``n, words`` for each frequency, the highest first. The number of
    different frequencies grows with the square root of the corpus at most.
    """
    ordered = land(vocabulary.orderBy(F.desc("n"), "word").withColumn("at", F.monotonically_increasing_id()), "numbers")
    part = F.shiftright("at", 33).cast("int")
    sizes = {r["part"]: r["count"] for r in ordered.groupBy(part.alias("part")).count().collect()}
    before = [1]
    for i in range(max(sizes, default=0)):
        before.append(before[-1] + sizes.get(i, 0))
    first = F.array(*[F.lit(x).cast("long") for x in before])
    often = sorted(((r["n"], r["count"]) for r in ordered.groupBy("n").count().collect()), reverse=True)
    return ordered.select("word", "n", (F.get(first, part) + F.col("at") % (1 << 33)).alias("mark")), np.array(often, float).reshape(-1, 2)


def predict_bits(mixer: Mixer, bit: np.ndarray, own: np.ndarray, after: np.ndarray, share: np.ndarray, rate: float = 0.05, step: int = 8192) -> np.ndarray:
    """Learn from bits, then return the base-10 logarithm of the probability of each.

    ``own`` counts a bit's occurrences in training and ``after`` the zeros and ones (2, bits) that
    followed the longer context; ``share`` is that of ones after the shorter context. Where it is
    0 or 1, no word has the other bit.
    """

    def look(after: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zeros, ones = after
        longer = (ones + PRIOR * share) / (zeros + PRIOR * (1 - share))
        known = (np.stack([zeros + ones, np.minimum(zeros, ones)]) + np.float32(1)).view(np.int32) // (1 << 23) - 127  # whole logarithms to base 2
        return np.log(np.stack([share / (1 - share), longer])), np.minimum(known, 7)

    free, share = (share > 0) & (share < 1), np.clip(share, 1e-6, 1 - 1e-6).astype(np.float32)
    learned = np.flatnonzero((own > 0) & free)
    for at in range(0, len(learned), step):
        some = learned[at : at + step]
        value = bit[some]
        others = np.take(after, some, 1) - np.stack([1 - value, value]).astype(np.float32)  # without the occurrence that is predicted
        mixer.learn(*look(others, share[some]), value, own[some], rate)
    one = [mixer.predict(*look(after[:, at : at + step], share[at : at + step])) for at in range(0, len(bit), step)]
    one = np.concatenate(one)
    return np.where(free, np.log(np.where(bit == 1, one, 1 - one)) / np.log(10), 0)


def share_of_ones(node: np.ndarray, place: int, ranks: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Of the occurrences of all words whose numbers begin with the bits of ``node``, the share with a one at ``place``."""
    nodes = (int(ranks[-1] - 1) >> place + 1) + 1
    table = nodes <= 4 * len(node)  # looking all nodes up in turn is quicker, unless they are far more
    low = (np.arange(nodes) if table else node) << place + 1
    low, middle, high = (np.interp(low + (i << place), ranks, sums) for i in range(3))
    share = (high - middle) / np.maximum(high - low, 1)
    return share[node] if table else share


def score_followers(keys: np.ndarray, uses: np.ndarray, ranks: np.ndarray, sums: np.ndarray, once: int) -> np.ndarray:
    """The base-10 logarithm of each word's probability after the word before it.

    ``keys`` are sorted pairs, ``uses`` how often each occurs in training. Numbers below
    ``ranks[i]`` occur ``sums[i]`` times in all, and evenly in between; the last ``once`` numbers
    occur once. Without that occurrence they would be new, which tells how likely new words are.
    The bits of numbers are taken from the highest on; pairs that are alike so far are one node.
    """
    total = np.r_[0, np.cumsum(uses, dtype=float)]
    number = (keys & np.uint64((1 << 32) - 1)).astype(np.int64)
    start = np.flatnonzero(np.diff(keys >> HALF, prepend=~keys[:1] >> HALF))
    seen, nodes = np.diff(total[np.r_[start, len(keys)]]), len(start)
    new = np.add.reduceat(np.where(number >= ranks[-1] - once, uses, 0), start)
    after = np.stack([seen - new, new]).astype(np.float32)
    share = np.full(2 * nodes, (once + 1) / (sums[-1] + 2))
    first = predict_bits(Mixer.new(FIRST), np.repeat([0, 1], nodes), after.ravel(), np.tile(after, 2), share).reshape(2, nodes)
    first = first[(number == 0).astype(np.int64), np.repeat(np.arange(nodes), np.diff(np.r_[start, len(keys)]))]

    # Neighbouring keys part at the highest bit in which they differ; words before, above all bits.
    places = int(ranks[-1] - 1).bit_length()
    parted = np.frexp((number[1:] ^ number[:-1]).astype(float))[1]
    parted = np.r_[places + 1, parted].astype(np.int8)
    parted[start] = places + 1
    mixer, score = Mixer.new(FIRST), np.zeros(nodes)
    for place in reversed(range(places)):
        start = np.flatnonzero(parted > place)
        above, bit = np.cumsum(parted[start] > place + 1) - 1, number[start] >> place & 1
        own = np.diff(total[np.r_[start, len(keys)]])
        other = seen[above] - own
        after = np.stack([np.where(bit, other, own), np.where(bit, own, other)]).astype(np.float32)
        score = score[above] + predict_bits(mixer, bit, own, after, share_of_ones(number[start] >> place + 1, place, ranks, sums))
        seen = own
    return (first + np.where(number > 0, score if len(score) == len(keys) else 0, 0)).astype(np.float32)


def score_new(places: np.ndarray, sizes: np.ndarray, spelled: np.ndarray) -> np.ndarray:
    """Scores of the texts' new words: spelled at first, later drawn from the text's earlier ones.

    How likely a repetition is follows from those in the text so far.
    """
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    at, doc = np.arange(len(places)) - start, np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((places, doc))
    fresh = np.r_[True, (np.diff(places[order].astype(np.int64)) != 0) | (np.diff(doc[order]) != 0)][: len(order)]
    first = np.flatnonzero(fresh)
    before = np.empty(len(places), np.int64)
    before[order] = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
    again = np.r_[0, np.cumsum(before > 0)]
    chance = (again[:-1] - again[start] + 0.1) / (at + 1)
    return np.where(before > 0, np.log10(chance * np.maximum(before, 1) / np.maximum(at, 1)), np.where(at > 0, np.log10(1 - chance), 0) + spelled)


def before_each(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each token's value replaced by that of the token before; a text's first one follows an end."""
    ends = np.cumsum(sizes)
    out = np.roll(values, 1)
    out[ends - sizes] = values[ends - 1]
    return out


def word_pairs(marks: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A key of each token with the one before it; ``marks`` tell the distinct words apart by their lower half.

    Keys with the same word before lie together. That word's mark is multiplied, which keeps
    marks apart and spreads them evenly.
    """
    own = marks.view(np.uint64)[places] << HALF
    return before_each(own, sizes) * MIX | own >> HALF


def count_pairs(chunks: DataFrame, parts: int = 8, judge: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """``chunk, pairs``: how often each distinct word pair of a chunk occurs in all flagged texts.

    Pairs are counted within their chunk first, then dealt over the tasks by the word before, so
    a common pair is one entry a chunk. The counts return in the order of the keys. ``judge`` may
    make other values of them; it gets the keys and counts of all pairs with the same words before.
    """
    bounds = np.array([(i << 32) // parts << 32 for i in range(1, parts)], np.uint64)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            sizes = np.array(row["sizes"], np.int64)
            pairs = word_pairs(np.array(row["marks"], np.int64), read_places(row["places"]), sizes)
            keys, at = np.unique(pairs, return_inverse=True)
            uses = np.bincount(at, np.repeat(np.array(row["flags"], bool), sizes), len(keys)).astype(np.uint64)
            cuts = np.searchsorted(keys, bounds)
            steps = [squeeze(np.diff(k, prepend=np.uint64(0))) for k in np.split(keys, cuts)]
            columns = [np.full(parts, row["chunk"]), np.arange(parts, dtype=np.int32), steps, [squeeze(u) for u in np.split(uses, cuts)]]
            yield pa.record_batch([pa.array(c) for c in columns], ["chunk", "part", "steps", "uses"])

    def read_keys(steps: pa.Scalar) -> np.ndarray:
        return np.cumsum(expand(steps.as_py(), np.uint64), dtype=np.uint64)

    def add(table: pa.Table) -> pa.Table:
        keys, total = np.zeros(0, np.uint64), np.zeros(0)
        held, size = [], 0
        for i, (steps, uses) in enumerate(zip(table.column("steps"), table.column("uses")), 1):
            held.append((read_keys(steps), expand(uses.as_py(), np.uint64)))
            size += len(held[-1][0])
            if i == table.num_rows or size > max(len(keys), 4 * PART_WORDS):
                keys, at = np.unique(np.concatenate([keys, *(k for k, _ in held)]), return_inverse=True)
                total = np.bincount(at, np.concatenate([total, *(u for _, u in held)]), len(keys))
                held, size = [], 0
        values = judge(keys, total) if judge and len(keys) else total.astype(np.uint64)
        found = [squeeze(values[np.searchsorted(keys, read_keys(steps))]) for steps in table.column("steps")]
        return table.select(["chunk", "part"]).append_column("uses", pa.array(found, pa.binary()))

    dealt = chunks.select("chunk", "flags", "sizes", "places", "marks").mapInArrow(split, "chunk long, part int, steps binary, uses binary")
    counted = dealt.groupBy("part").applyInArrow(add, "chunk long, part int, uses binary")
    ordered = F.array_sort(F.collect_list(F.struct("part", "uses")))
    return counted.groupBy("chunk").agg(F.transform(ordered, lambda x: x["uses"]).alias("pairs"))


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the documents that aren't held out and score all of them.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score`` for every row. Tokens are lower-case words and the end of the text.
    ``base_score`` is that of single-word counts with one added. A null text is an empty one;
    a null ``held_out`` counts as true. With nothing to train on, all scores are those of an
    untrained model. Repeated rows count as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
        (~F.coalesce(held_out, F.lit(True))).alias("flag"),
    )
    chunks = index_words(texts, lambda: split_words, "words")
    words = distinct_words(chunks)
    vocabulary = land(words.groupBy("word").agg(F.sum("uses").alias("n")), "vocabulary")
    known = vocabulary.where("n > 0")
    tokens, distinct, once = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    # New words are spelled like other words, not like frequent ones: each counts once.
    spelled = known.select("word", F.lit(1).cast("long").alias("n"))
    table = spark.sparkContext.broadcast(count_bits(spelled))
    new = score_words(vocabulary.where("n = 0"), table, learn_mixer(spelled, table)).withColumn("mark", F.lit(0).cast("long"))
    numbered, often = number_words(known)
    ranks, sums = np.cumsum(np.r_[0, 1, often[:, 1]]), np.cumsum(np.r_[0, 0, often[:, 0] * often[:, 1]])
    found = words.select("chunk", "place", "word").join(new.unionByName(numbered, allowMissingColumns=True), "word").select(
        "chunk", "place", "mark", "n", F.col("score").cast("float").alias("score")
    )
    chunks = land(bring_back(chunks, found, "mark array<long>, n array<long>, score array<float>").withColumnRenamed("mark", "marks"), "marks")

    def judge(keys: np.ndarray, uses: np.ndarray) -> np.ndarray:
        return np.rint(score_followers(keys, uses, ranks, sums, once) * GRAIN).astype(np.int32)

    pairs = count_pairs(chunks, 1 + tokens // PART_WORDS, judge)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            places, sizes = read_places(row["places"]), np.array(row["sizes"], np.int64)
            marks, n = np.array(row["marks"], np.int64), np.array(row["n"], np.int64)
            order = np.unique(word_pairs(marks, places, sizes), return_inverse=True)[1]
            score = np.concatenate([expand(x, np.int32) for x in row["pairs"]])[order] / GRAIN
            new = marks[places] == 0
            ends = np.r_[0, np.cumsum(new)][np.r_[0, np.cumsum(sizes)]]
            score[new] += score_new(places[new], np.diff(ends), np.array(row["score"], float)[places[new]])
            base = np.log10((n + 1) / (tokens + distinct + 1))
            starts = np.cumsum(sizes) - sizes
            seen, base, score = [np.add.reduceat(x, starts) for x in ((n > 0).astype(np.int64)[places], base[places], score)]
            columns = [row["doc_ids"], [not f for f in row["flags"]], sizes, seen, np.full(len(sizes), tokens), base, score]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return chunks.join(pairs, "chunk").mapInArrow(build, schema)
