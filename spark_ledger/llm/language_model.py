"""Scores of texts under a word model learnt from the same corpus.

The model is an automaton whose states are the last two words, the last one, or none. A state has an arc
for each word that followed in training, with its smoothed probability, and a failure arc to the state
with one word less. The state without words spells new words letter by letter. No machine holds all of
the model. Documents are scored in blocks, and for each block the corpus-wide counts of the words, pairs
and triples that occur there are gathered: the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.llm.common import read_table, stored

#: Documents are held out of training if the CRC-32 of their id modulo ``FOLDS`` is ``HELD_OUT``.
FOLDS, HELD_OUT = 5, 1
#: Tokens from which a block is full. The blocks' messages to each other grow with the square of
#: their number, so a corpus of many thousand blocks wants larger ones.
BLOCK_TOKENS = 1 << 19
#: A word has no space, so this stands for the end of a text; it is also the state before its start.
END = xxhash.xxh3_64_intdigest(b" ")

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Hashes of pairs and triples keep 44 bits. Of a billion, one in 17,000 shares its hash with another.
_SHORT = np.uint64((1 << 64) - (1 << 20))
_BLOCK = (
    "block long, doc_ids binary, no_id binary, held_out binary, lengths binary, tokens binary, words binary, "
    "spellings binary, letters array<long>"
)
#: Counts of how often training words have each byte, and at the end of how often a word ends.
LETTERS = 257


def _packed(values: np.ndarray) -> bytes:
    """Numbers, compressed, with their highest bytes together, where small ones leave long runs of zeros."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T[::-1].tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes[::-1].T).view(kind).ravel()


def held_out(doc_id: int | None) -> bool:
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % FOLDS == HELD_OUT


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents as numbers of words in the block's own sorted list of word hashes."""
    part, n_blocks = TaskContext.get().partitionId(), 0

    def block(docs: list[tuple], spelled: dict[int, bytes], letters: np.ndarray) -> pa.RecordBatch:
        ids, texts = zip(*docs)
        words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        columns = [
            np.array([i or 0 for i in ids], np.int64),
            np.array([i is None for i in ids]),
            np.array([held_out(i) for i in ids]),
            np.array([len(t) for t in texts], np.int64),
            tokens.astype(np.uint32),
            np.diff(words, prepend=np.uint64(0)),
        ]
        columns = [pa.array([(part << 32) + n_blocks]), *(pa.array([_packed(c)]) for c in columns)]
        columns += [pa.array([b" ".join(spelled[word] for word in words.tolist())]), pa.array([letters])]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _BLOCK.split(", ")])

    docs, size, spelled, letters = [], 0, {END: b""}, np.zeros(LETTERS, np.int64)
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            found = (text.as_py() or "").encode().lower().split()
            hashes = [*map(xxhash.xxh3_64_intdigest, found), END]
            docs.append((doc_id, np.array(hashes, np.uint64)))
            spelled.update(zip(hashes, found))
            if not held_out(doc_id):
                letters[:-1] += np.bincount(np.frombuffer(b"".join(found), np.uint8), minlength=LETTERS - 1)
                letters[-1] += len(hashes)
            size += len(hashes)
            if size >= BLOCK_TOKENS:
                yield block(docs, spelled, letters)
                docs, size, n_blocks, spelled, letters = [], 0, n_blocks + 1, {END: b""}, np.zeros(LETTERS, np.int64)
    if docs:
        yield block(docs, spelled, letters)


def _mixed(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of sequences from those of all but the last word and of that word."""
    mixed = ((before ^ (before >> np.uint64(29))) * _MIX + word) * _MIX
    return (mixed ^ (mixed >> np.uint64(32))) & _SHORT


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row after another, as each is large."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


class Block:
    """A block's documents: their tokens, and the pairs and triples that each makes with those before.

    The first token of a text follows on an end, and is in no triple; ``later`` has the places of all others.
    """

    def __init__(self, row: dict):
        read = lambda name, kind: _unpacked(row[name], kind)
        self.words, self.tokens, self.lengths = read("words", np.uint64), read("tokens", np.uint32), read("lengths", np.int64)
        self.doc_ids, self.no_id, self.held_out = read("doc_ids", np.int64), read("no_id", bool), read("held_out", bool)
        self.words = np.cumsum(self.words, dtype=np.uint64)
        self.before = np.r_[np.searchsorted(self.words, np.uint64(END)), self.tokens[:-1]]
        self.pairs, self.pair_of = np.unique(_mixed(self.words[self.before], self.words[self.tokens]), return_inverse=True)
        self.starts = np.r_[0, np.cumsum(self.lengths)[:-1]]
        self.later = np.delete(np.arange(len(self.tokens)), self.starts)
        triples = _mixed(self.pairs[self.pair_of[self.later - 1]], self.words[self.tokens[self.later]])
        self.triples, self.triple_of = np.unique(triples, return_inverse=True)


def _ranges(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Where each of ``n_ranges`` equal parts of the 64-bit numbers begins in the sorted keys."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32), np.arange(n_ranges + 1))


def _ask(n_ranges: int) -> Callable:
    """Each block's words, pairs and triples with their training counts there, in parts by range of hashes.

    The sorted hashes travel as the gaps between them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row)
            training = np.repeat(~block.held_out, block.lengths)
            sequences = (
                (block.words, block.tokens[training]),
                (block.pairs, block.pair_of[training]),
                (block.triples, block.triple_of[training[block.later]]),
            )
            for order, (keys, uses) in enumerate(sequences, 1):
                counts = np.bincount(uses, minlength=len(keys)).astype(np.uint32)
                cuts = _ranges(keys, n_ranges)
                parts = [(r, low, high) for r, (low, high) in enumerate(zip(cuts, cuts[1:])) if low < high]
                if not parts:
                    continue
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([order] * len(parts)),
                        pa.array([r for r, _, _ in parts]),
                        pa.array([row["block"]] * len(parts)),
                        pa.array([_packed(np.diff(keys[low:high], prepend=np.uint64(0))) for _, low, high in parts]),
                        pa.array([_packed(counts[low:high]) for _, low, high in parts]),
                    ],
                    ["order", "range", "block", "keys", "counts"],
                )

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corpus-wide counts in the order asked for, and sums over each range.

    ``sums`` holds the number of keys seen in training, those seen once, and all their uses; then,
    for each power of two, how many keys are seen that often, and their uses.
    """

    def answers(of: tuple, asked: list[dict]) -> pa.RecordBatch:
        keys = [np.cumsum(_unpacked(x["keys"], np.uint64), dtype=np.uint64) for x in asked]
        counts = np.concatenate([_unpacked(x["counts"], np.uint32) for x in asked])
        distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(index, counts, len(distinct)).astype(np.int64)
        seen = totals[totals > 0]
        power = np.log2(seen).astype(int)
        sums = [len(seen), (seen == 1).sum(), seen.sum(), *np.bincount(power, minlength=64), *np.bincount(power, seen, 64)]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([of[0]] * len(asked)),
                pa.array([of[1]] * len(asked)),
                pa.array([x["block"] for x in asked]),
                pa.array([_packed(part) for part in np.split(totals[index], cuts)]),
                pa.array([[float(x) for x in sums]] + [None] * (len(asked) - 1), pa.list_(pa.float64())),
            ],
            ["order", "range", "block", "totals", "sums"],
        )

    of, asked = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if (row["order"], row["range"]) != of:
                if asked:
                    yield answers(of, asked)
                of, asked = (row["order"], row["range"]), []
            asked.append(row)
    if asked:
        yield answers(of, asked)


def followers_power(n_pairs: float, keys: np.ndarray, uses: np.ndarray) -> float:
    """The power of a word's count that estimates how many different words follow it.

    It is chosen such that the estimates for all words add up to the number of different pairs.
    """
    some = keys > 0
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if (keys[some] * (uses[some] / keys[some]) ** middle).sum() < n_pairs else (low, middle)
    return high


def spelling_chances(spellings: bytes, letters: np.ndarray) -> np.ndarray:
    """The chance of each word, from how often training words have its letters; an end is an empty word.

    Those of all words there can be add up to 1.
    """
    chance = letters + 1.0
    chance[list(b" \t\n\x0b\x0c\r")] = 0
    weights = np.log(np.maximum(chance, 1e-300) / chance.sum())
    lengths = np.array([len(word) for word in spellings.split(b" ")])
    so_far = np.r_[0, np.cumsum(weights[np.frombuffer(spellings.replace(b" ", b""), np.uint8)])]
    ends = np.cumsum(lengths)
    return np.exp(so_far[ends] - so_far[ends - lengths] + weights[-1])


class BackoffAutomaton:
    """The part of the model that a block reaches.

    ``counts`` has the training uses of the block's words, pairs and triples. An arc's count is smoothed
    by the chance that the state with one word less gives, weighted with the number of different
    followers that a state of that count has (Witten and Bell). Without a count, that leaves the
    weight of the failure arc times the chance there. So the chances of all next words add up to 1.
    """

    def __init__(self, block: Block, counts: list[np.ndarray], spelled: np.ndarray, n: float, once: float, powers: list[float]):
        words, pairs, triples = counts
        unknown = (once + 1) / (n + 2)
        self.block, self.root = block, (1 - unknown) * words / max(n, 1) + unknown * spelled
        self.root /= 1 if n else unknown
        word, before = (np.empty(len(pairs), np.int64) for _ in range(2))
        word[block.pair_of], before[block.pair_of] = block.tokens, block.before
        self.after_one = self._arcs(pairs, words[before], self.root[word], powers[0])
        pair, before = (np.empty(len(triples), np.int64) for _ in range(2))
        pair[block.triple_of], before[block.triple_of] = block.pair_of[block.later], block.pair_of[block.later - 1]
        self.after_two = self._arcs(triples, pairs[before], self.after_one[pair], powers[1])

    @staticmethod
    def _arcs(uses: np.ndarray, state: np.ndarray, lower: np.ndarray, power: float) -> np.ndarray:
        followers = np.maximum(state, 1.0) ** power
        return (uses + followers * lower) / (state + followers)

    def traverse(self) -> np.ndarray:
        """The base-10 logarithm of each step's chance, from left to right.

        The state before a token is the words before it, so the steps of all texts are taken at once.
        """
        steps = self.after_one[self.block.pair_of]
        steps[self.block.later] = self.after_two[self.block.triple_of]
        return np.log10(steps)


def _score(sums: list[list[float]], letters: np.ndarray) -> Callable:
    distinct, once, n = sums[0][:3]
    powers = [followers_power(more[0], np.array(own[3:67]), np.array(own[67:])) for own, more in zip(sums, sums[1:])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row)
            answers = sorted(row["answers"], key=lambda x: (x["order"], x["range"]))
            parts = [[_unpacked(x["totals"], np.int64) for x in answers if x["order"] == order] for order in (1, 2, 3)]
            counts = [np.concatenate([np.empty(0, np.int64), *part]) for part in parts]
            automaton = BackoffAutomaton(block, counts, spelling_chances(row["spellings"], letters), n, once, powers)
            count = counts[0][block.tokens]
            base = np.log10((count + 0.5) / (n + 0.5 * (distinct + 1)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block.doc_ids, mask=block.no_id),
                    pa.array(block.held_out),
                    pa.array(block.lengths),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), block.starts)),
                    pa.array(np.full(len(block.starts), int(n))),
                    pa.array(np.add.reduceat(base, block.starts)),
                    pa.array(np.add.reduceat(automaton.traverse(), block.starts)),
                ],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """Base-10 log-probabilities of each row of ``docs`` (doc_id, text), learnt from four fifths of them.

    Tokens are the words, A-Z in lower case, and one end per text. ``base_score`` takes each token by
    itself with half a count added; ``score`` is that of the word model. A null or empty text is an
    end alone. A null id counts as an empty one when texts are held out. Repeated rows count each.

    Blocks send their counts to ranges of hashes. There are fewer ranges than blocks, so that messages
    grow less than with the square of the corpus.
    """
    blocks = stored(docs.select("doc_id", "text").mapInArrow(_encode, _BLOCK), "text-blocks")
    n_ranges = max(1, round(blocks.count() ** 0.75))
    asked = blocks.drop("spellings", "letters").mapInArrow(_ask(n_ranges), "order long, range long, block long, keys binary, counts binary")
    asked = asked.repartition("order", "range").sortWithinPartitions("order", "range")
    answers = stored(
        asked.mapInArrow(_count, "order long, range long, block long, totals binary, sums array<double>"), "model-counts"
    )
    added = lambda column, n: [F.coalesce(F.sum(F.get(column, F.lit(i))), F.lit(0)) for i in range(n)]
    sums = {row[0]: list(row[1:]) for row in answers.filter("sums is not null").groupBy("order").agg(*added("sums", 131)).collect()}
    letters = np.array(blocks.agg(*added("letters", LETTERS)).first(), float)
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("order", "range", "totals")).alias("answers"))
    kinds = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    score = _score([sums.get(order, [0.0] * 131) for order in (1, 2, 3)], letters)
    return blocks.drop("letters").join(gathered, "block").mapInArrow(score, kinds)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of the corpus, for ranking and filtering."""
    return score_documents(read_table(spark, folder, "documents"))
