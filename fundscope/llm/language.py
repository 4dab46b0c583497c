"""Language of texts by a linear-chain conditional random field over their words.

The field labels every word of a text, so code-switched text comes apart into
its languages.  A word's features are its letter n-grams, those that touch its
start or end (the affixes) apart from inner ones, and how frequent it is in
each language's lexicon.  Transitions are learned from sequences that switch
between languages.  Forward-backward gives each word's probabilities, and their
mean is the text's.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.shingles import word_hashes
from fundscope.llm.tables import without

UNKNOWN = "und"
GRAMS = (3, 4)
TABLE = 1 << 18
LEXICON_WORDS = 5_000
SAMPLE_DOCUMENTS = 300
SAMPLE_CHARACTERS = 20_000
RANKED_PARTS = 32
RUN_WORDS = 25
SLICE_CHARACTERS = 3_000_000
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


@dataclass
class Field:
    """A trained field: weights by hashed n-gram, lexicon by word hash, and switching weights."""

    langs: list[str]
    words: np.ndarray
    frequency: np.ndarray
    grams: np.ndarray
    lexicon_weight: float
    moves: np.ndarray


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one run of folded bytes with a space around each, and where each starts."""
    parts = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b"    ", np.uint8)
    return _FOLD[data], np.cumsum([1, *(len(p) + 1 for p in parts)])


def gram_codes(data: np.ndarray, n: int) -> np.ndarray:
    """The table row of the n-gram at every position."""
    codes = data[:len(data) - 3].astype(np.uint32)
    for k in range(1, n):
        codes = codes * np.uint32(257) + data[k:len(data) - 3 + k]
    return (codes * np.uint32(2654435769) + np.uint32(n)) * np.uint32(2246822519) >> np.uint32(32 - 18)


def lexicon_features(words: np.ndarray, field: Field) -> np.ndarray:
    """Each word's log frequency per language, relative to its mean; zeros for unlisted words."""
    if not len(field.words):
        return np.zeros((len(words), len(field.langs)), np.float32)
    at = np.minimum(np.searchsorted(field.words, words), len(field.words) - 1)
    return field.frequency[at] * (field.words[at] == words)[:, None]


def word_scores(data: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, field: Field) -> np.ndarray:
    """The weight of each language for each word."""
    scores = lexicon_features(words, field) * field.lexicon_weight
    for n in GRAMS:
        sums = np.zeros((len(data) - 2, len(field.langs)))
        np.cumsum(field.grams[gram_codes(data, n)], axis=0, out=sums[1:])
        scores += sums[np.maximum(ends + 2 - n, starts - 1)] - sums[starts - 1]
    return scores


def forward_backward(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray, count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities and, if wanted, the expected number of moves between languages.

    ``bounds`` are the texts' word offsets.  All texts advance together, one
    word at a time, the longer ones first in the arrays.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = bounds[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30
    step = np.exp(moves)
    ahead = np.empty_like(local)
    for t, n in enumerate(active):
        at = first[:n] + t
        value = local[at] if t == 0 else (ahead[at - 1] @ step) * local[at]
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    back, expected = np.ones_like(local), np.zeros_like(step)
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        carried = local[at] * back[at]
        value = carried @ step.T
        back[at - 1] = value / value.sum(axis=1, keepdims=True)
        if count_moves:
            expected += step * (ahead[at - 1].T @ (carried / np.einsum("ij,jk,ik->i", ahead[at - 1], step, carried)[:, None]))
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True), expected


def train_field(texts: list[str], labels: list[str], lexicon: dict[str, dict[str, float]], rounds: int = 12, seed: int = 1) -> Field:
    """Fits the field to labelled texts by gradient steps.

    ``lexicon`` holds each language's frequent words and their shares.  Runs of
    words are dealt into new sequences, so that languages alternate.
    """
    langs = sorted(set(labels) | set(lexicon))
    if not langs:
        return Field([], np.zeros(0, np.uint64), np.zeros((0, 0), np.float32), np.zeros((TABLE, 0), np.float32), 0.0, np.zeros((0, 0)))
    listed = sorted(set().union(*lexicon.values())) if lexicon else []
    shares = np.log(np.array([[lexicon.get(lang, {}).get(w, 0) for lang in langs] for w in listed]).reshape(-1, len(langs)) + 1e-5)
    data, offsets = joined(listed)
    hashes = word_hashes(data, np.array([0, len(data)]))[0]
    order = np.argsort(hashes)
    field = Field(langs, hashes[order], (shares - shares.mean(axis=1, keepdims=True))[order].astype(np.float32),
                  np.zeros((TABLE, len(langs)), np.float32), 0.1, np.zeros((len(langs), len(langs))))
    rng, runs = np.random.default_rng(seed), []
    for text, label in zip(texts, labels, strict=True):
        words = text.split()
        cuts = np.cumsum(rng.geometric(1 / RUN_WORDS, len(words) // RUN_WORDS + 1)).tolist()
        runs += [(words[a:b], label) for a, b in zip([0, *cuts], [*cuts, len(words)], strict=True) if words[a:b]]
    runs = [runs[k] for k in rng.permutation(len(runs))]
    if not runs:
        return field
    data, offsets = joined([" ".join(w for words, _ in runs[k:k + 8] for w in words) for k in range(0, len(runs), 8)])
    words, starts, ends = word_hashes(data, np.array([0, len(data)]))
    bounds = np.searchsorted(starts, offsets)
    truth = np.repeat([langs.index(label) for _, label in runs], [len(word_hashes(*_single(ws))[0]) for ws, _ in runs])
    seen_moves = np.zeros_like(field.moves)
    inner = np.setdiff1d(np.arange(1, len(truth)), bounds)
    np.add.at(seen_moves, (truth[inner - 1], truth[inner]), 1)
    features = lexicon_features(words, field)
    grams = []
    for n in GRAMS:
        low, high = starts - 1, np.maximum(ends + 2 - n, starts - 1)
        owner = np.repeat(np.arange(len(words)), high - low)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[owner]
        grams.append((gram_codes(data, n)[place], owner))
    codes, owner = (np.concatenate(x) for x in zip(*grams, strict=True))
    total = {"grams": np.full(field.grams.shape, 1e-3), "moves": np.full(field.moves.shape, 1e-3), "lexicon": 1e-3}
    for _ in range(rounds):
        chance, expected = forward_backward(word_scores(data, words, starts, ends, field), bounds, field.moves, True)
        miss = -chance
        miss[np.arange(len(truth)), truth] += 1
        slope = np.stack([np.bincount(codes, miss[owner, k], TABLE) for k in range(len(langs))], axis=1) - 0.01 * field.grams
        total["grams"] += slope**2
        field.grams += (0.3 * slope / np.sqrt(total["grams"])).astype(np.float32)
        slope = seen_moves - expected - 0.01 * field.moves
        total["moves"] += slope**2
        field.moves += 0.3 * slope / np.sqrt(total["moves"])
        slope = float((miss * features).sum())
        total["lexicon"] += slope**2
        field.lexicon_weight += 0.1 * slope / total["lexicon"]**0.5
    return field


def _single(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data, _ = joined([" ".join(words)])
    return data, np.array([0, len(data)])


def label_texts(texts: list[str | None], field: Field) -> list[tuple[str, float, list[dict]]]:
    """Per text: its language, that language's share, and runs of words of one language each."""
    known = [k for k, t in enumerate(texts) if t and field.langs and any(map(str.isalpha, t))]
    result: list[tuple[str, float, list[dict]]] = [(UNKNOWN, 0.0, [])] * len(texts)
    if not known:
        return result
    data, offsets = joined([texts[k] for k in known])
    words, starts, ends = word_hashes(data, np.array([0, len(data)]))
    bounds = np.searchsorted(starts, offsets)
    chance, _ = forward_backward(word_scores(data, words, starts, ends, field), bounds, field.moves)
    shares = np.add.reduceat(chance, bounds[:-1]) / np.diff(bounds)[:, None]
    best = chance.argmax(axis=1)
    turns = np.union1d(np.flatnonzero(np.diff(best, prepend=-1)), bounds[:-1])
    ends_of = np.append(turns[1:], len(best))
    at = np.searchsorted(turns, bounds)
    for k, share, word, a, b in zip(known, shares, bounds[:-1], at[:-1], at[1:], strict=True):
        runs = [{"lang": field.langs[best[s]], "first_word": int(s - word), "n_words": int(e - s)}
                for s, e in zip(turns[a:b], ends_of[a:b], strict=True)]
        result[k] = field.langs[share.argmax()], float(min(1.0, share.max())), runs
    return result


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the texts of each language hold each word, and, as the count of the null word, how many words they hold."""
    counts: defaultdict[str, Counter] = defaultdict(Counter)

    def flush() -> pa.RecordBatch:
        sums = [(lang, None, own.total()) for lang, own in counts.items()]
        rows = [(lang, w, n) for lang, own in counts.items() for w, n in own.items()]
        counts.clear()
        columns = list(zip(*(rows + sums), strict=True)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())], ["lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            counts[lang].update((text.as_py() or "").lower().split())
        if sum(map(len, counts.values())) > 300_000:
            yield flush()
    yield flush()


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Field:
    """Trains a field on labelled rows; rows of null language or text are passed over.

    The lexicons count the words of all rows; each keeps its ``LEXICON_WORDS``
    most frequent ones.  The weights are fitted on a sample: the first
    ``SAMPLE_DOCUMENTS`` texts of at most ``SAMPLE_CHARACTERS`` characters, in an
    order given by a hash of the id.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("order")).dropna(subset=["lang", "text"])
    counts = rows.select("lang", "text").mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rank = lambda *groups: F.row_number().over(Window.partitionBy("lang", *groups).orderBy(F.col("word").isNotNull(), F.desc("n"), "word"))
    # The most frequent words of a language are among those of its parts, which many tasks rank.
    part = F.pmod(F.xxhash64("word"), F.lit(RANKED_PARTS))
    counts = counts.withColumn("part", part).withColumn("rank", rank("part")).where(F.col("rank") <= LEXICON_WORDS + 1)
    lexicon: defaultdict[str, dict[str, float]] = defaultdict(dict)
    totals = {}
    for r in counts.withColumn("rank", rank()).where(F.col("rank") <= LEXICON_WORDS + 1).orderBy("lang", "rank").collect():
        if r["word"] is None:
            totals[r["lang"]] = r["n"]
        else:
            lexicon[r["lang"]][r["word"]] = r["n"] / totals[r["lang"]]
    # Numbers settle which rows belong to the sample, so that only its own texts travel.
    able = rows.where(F.length("text") <= SAMPLE_CHARACTERS)
    last = able.select("order").orderBy("order").limit(SAMPLE_DOCUMENTS).agg(F.max("order")).first()[0]
    sample = able.where(F.col("order") <= last).orderBy("order", "text").limit(SAMPLE_DOCUMENTS).collect() if last is not None else []
    return train_field([r["text"] for r in sample], [r["lang"] for r in sample], dict(lexicon))


def identify_languages(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``score`` and ``lang_runs``, which replace columns of these names.

    ``score`` is the expected share of the text's words in that language, and
    ``lang_runs`` splits the words into runs of one language (``lang``,
    ``first_word``, ``n_words``).  Null texts and texts without a letter get
    ``und``, 0 and no runs.  Texts are read whole.
    """
    @F.arrow_udf("struct<lang_pred:string,score:double,lang_runs:array<struct<lang:string,first_word:int,n_words:int>>>")
    def label(texts: pa.Array) -> pa.Array:
        done, waiting, total = [], [], 0
        for text in texts.to_pylist():
            if waiting and total + len(text or "") > SLICE_CHARACTERS:
                done += label_texts(waiting, field)
                waiting, total = [], 0
            waiting.append(text)
            total += len(text or "")
        done += label_texts(waiting, field)
        kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.float64()),
                                           pa.array([d[2] for d in done], kind)], ["lang_pred", "score", "lang_runs"])
    docs = without(docs, "lang_pred", "score", "lang_runs")
    names = docs.columns
    return docs.select(*names, label(F.col(text_col).cast("string")).alias("found")).select(*names, "found.*")
