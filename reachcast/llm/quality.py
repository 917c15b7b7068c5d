"""Quality rules by labelling the lines of a document.

A linear-chain conditional random field marks every line as content or
boilerplate, from what the line looks like and from the lines around it. Its
weights are learnt from documents with a quality label, whose lines take the
document's label. A document is kept if most of its words are content and it
passes two plain rules on length and repetition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
BREAKS = " \t\n\x0b\x0c\r"
REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_CONTENT = 0.5
# Labelled documents learnt from, about.
SAMPLE_DOCUMENTS = 2000
ROUNDS = 150
_STOPS = (b".", b"!", b"?", b":", b";", b'"', b")")


@dataclass
class LineModel:
    emit: np.ndarray  # (feature, state); state 1 is content
    move: np.ndarray  # (state, next state)


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row per line that has a word; each feature lies between 0 and 1."""
    rows, seen = [], set()
    for line in lines:
        words = line.split()
        count = len(words)
        letters = sum(map(len, words))
        symbols = len(line) - len(line.translate(None, SYMBOLS))
        digits = len(line) - len(line.translate(None, b"0123456789"))
        marks = len(line) - len(line.translate(None, b"!?=_~^@/\\{}[]"))
        rows.append((1.0, min(1.0, 5 * symbols / letters), min(1.0, 3 * digits / letters), min(1.0, 5 * marks / letters),
                     sum(map(bytes.isupper, words)) / count, 1 - len(set(words)) / count, 1 / count,
                     float(words[-1].endswith(_STOPS)), float(line in seen), min(1.0, letters / count / 20)))
        seen.add(line)
    return np.array(rows).reshape(-1, 10)


def _lines(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return [line for line in data.split(b"\n") if line.split()]


def repeated_words(words: list[bytes]) -> int:
    """Words within an eight-word run that occurs twice or more, the first included."""
    runs = len(words) - REPEAT_WORDS + 1
    if runs < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(word, len(number) + 1) for word in words], np.uint64)
    if len(number) == len(words):
        return 0
    key = np.zeros(runs, np.uint64)
    for k in range(REPEAT_WORDS):
        # A different odd factor per round mixes the ids into 64 bits.
        key = (key ^ ids[k:k + runs]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    _, back, times = np.unique(key, return_inverse=True, return_counts=True)
    repeated = times[back] > 1
    covered = np.zeros(len(words), bool)
    for k in range(REPEAT_WORDS):
        covered[k:k + runs] |= repeated
    return int(covered.sum())


def viterbi(model: LineModel, features: np.ndarray) -> np.ndarray:
    """The most likely states of a document's lines."""
    scores = (features @ model.emit).tolist()
    (stay0, to1), (to0, stay1) = model.move.tolist()
    a, b = scores[0]
    back = []
    for s0, s1 in scores[1:]:
        from0, from1 = a + stay0 < b + to0, a + to1 < b + stay1
        back.append((from0, from1))
        a, b = s0 + (b + to0 if from0 else a + stay0), s1 + (b + stay1 if from1 else a + to1)
    state = int(b > a)
    states = [state]
    for step in reversed(back):
        state = int(step[state])
        states.append(state)
    return np.array(states[::-1])


def fit(documents: list[tuple[np.ndarray, int]], rounds: int = ROUNDS, rate: float = 0.3) -> LineModel:
    """Learn from (features of the lines, quality 0 or 1) by gradient ascent on the likelihood."""
    model = LineModel(np.zeros((10, 2)), np.zeros((2, 2)))
    documents = sorted((d for d in documents if len(d[0])), key=lambda d: -len(d[0]))
    if not documents:
        return LineModel(np.eye(10, 2)[:, ::-1], model.move)  # nothing learnt: all lines are content
    sizes = np.array([len(x) for x, _ in documents])
    label = np.array([y for _, y in documents])
    # Longest first: the documents that have a line t are the first alive[t].
    alive = [int((sizes > t).sum()) for t in range(sizes[0])]
    layers = [np.stack([x[t] for x, _ in documents[:n]]) for t, n in enumerate(alive)]
    # Each class weighs half, each document alike.
    weight = np.where(label == 1, 0.5 / max(1, (label == 1).sum()), 0.5 / max(1, (label == 0).sum())) / sizes
    square = [np.full((2, 2), 1e-8), np.full((10, 2), 1e-8)]
    for _ in range(rounds):
        ahead = [layers[0] @ model.emit]
        for t in range(1, len(alive)):
            ahead.append(layers[t] @ model.emit + np.logaddexp(*(ahead[-1][:alive[t], s, None] + model.move[s] for s in (0, 1))))
        emit, move = np.zeros((10, 2)), np.zeros((2, 2))
        behind = np.zeros((alive[-1], 2))
        for t in range(len(alive) - 1, -1, -1):
            if t + 1 < len(alive):
                following = layers[t + 1] @ model.emit + behind
                n = alive[t + 1]
                pair = ahead[t][:n, :, None] + model.move + following[:, None, :]
                pair = np.exp(pair - np.logaddexp.reduce(pair, axis=(1, 2), keepdims=True))
                truth = np.zeros_like(pair)
                truth[np.arange(n), label[:n], label[:n]] = 1
                move += ((truth - pair) * weight[:n, None, None]).sum(axis=0)
                behind = np.zeros((alive[t], 2))
                behind[:n] = np.logaddexp(*(model.move[:, s] + following[:, s, None] for s in (0, 1)))
            share = ahead[t] + behind
            share = np.exp(share - np.logaddexp.reduce(share, axis=1, keepdims=True))
            emit += layers[t].T @ ((np.eye(2)[label[:alive[t]]] - share) * weight[:alive[t], None])
        for values, step, total in ((model.move, move - 1e-4 * model.move, square[0]), (model.emit, emit - 1e-4 * model.emit, square[1])):
            total += step ** 2
            values += rate * step / np.sqrt(total)
    return model


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineModel:
    """Learn from documents (doc_id, text) that `labels` (doc_id, quality) covers.

    About `sample` labelled documents are used, chosen by a hash of the doc_id;
    each is read whole. Without labelled documents every line counts as content.
    """
    known = labels.select("doc_id", "quality").filter("quality in (0, 1)")
    total = known.count()
    chance = F.pmod(F.xxhash64("doc_id", F.lit(ROUNDS)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.filter(chance * total < sample)

    @F.arrow_udf("array<array<double>>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([line_features(_lines(text.as_py())).tolist() for text in texts], pa.list_(pa.list_(pa.float64())))

    # About `sample` rows by construction.
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id")
    rows = found.select(features("text").alias("lines"), "quality").collect()
    return fit([(np.array(row["lines"]).reshape(-1, 10), row["quality"]) for row in rows])


def judge(df: DataFrame, model: LineModel) -> DataFrame:
    """`df` with word and line counts of its column `text`, `content_share`, `base_failed` and `kept`.

    Words are runs of anything but ASCII white space. `word_chars` counts their
    characters, `n_symbols` those that mark tables and markup, `n_dup_lines` lines
    with a word that equal an earlier one, `n_repeat_words` words in repeated
    eight-word runs. A null or empty text has none of them and is not kept. Other
    columns stay; input columns with the new names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    fields = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
              "n_repeat_words": "bigint", "content_share": "double", "base_failed": "boolean", "kept": "boolean"}
    arrow = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    kind = pa.struct([(name, arrow[x]) for name, x in fields.items()])

    def measure(text: str | None) -> tuple:
        text = text or ""
        data = text.encode("utf-8", "surrogatepass")
        words, lines = data.split(), _lines(text)
        count, repeated = len(words), repeated_words(words)
        failed = count < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * count
        share = 0.0
        if lines:
            sizes = np.array([len(line.split()) for line in lines])
            share = float(sizes @ viterbi(shared.value, line_features(lines)) / count)
        return (count, len(text) - sum(map(text.count, BREAKS)), len(data) - len(data.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)), repeated, share, failed, not failed and share >= LEAST_CONTENT)

    @F.arrow_udf(", ".join(f"{name} {x}" for name, x in fields.items()))
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(fields, measure(text.as_py()))) for text in texts], kind)

    return (df.drop(*fields).withColumn("_judged", measured("text"))
            .select("*", *[f"_judged.{name}" for name in fields]).drop("_judged"))
