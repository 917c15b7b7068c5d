"""Language identification by prediction by partial matching.

For every language, a tree of byte contexts up to three bytes deep counts which
byte came next in labelled texts. A text's code length under a language is what
coding it with these frozen counts would take: the deepest known context codes
the next byte, or an escape and a shorter context does. The language with the
shortest code wins.

As the counts are frozen, the cost of a byte depends on its context alone. All
costs are therefore worked out once, as a table of contexts and bytes, and a text
is scored by looking up each of its bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 3
# Labelled texts learnt from, per language, about.
SAMPLE_TEXTS = 600
# Contexts seen less often than this lead to the shorter one.
MIN_SEEN = 3
BLOCK = 1 << 16
UNKNOWN = "und"


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)


def _counts(texts: pd.DataFrame) -> pd.DataFrame:
    """How often each run of up to ORDER + 1 bytes occurs in one language; `gram` has the length on top."""
    found: dict[int, int] = {}
    for text in texts["text"]:
        data = np.concatenate((np.zeros(ORDER, np.int64), _bytes(text).astype(np.int64)))
        for length in range(1, ORDER + 2):
            gram = np.zeros(len(data) - ORDER, np.int64)
            for back in range(length - 1, -1, -1):
                gram = gram << 8 | data[ORDER - back:len(data) - back]
            for value, n in zip(*(x.tolist() for x in np.unique(gram, return_counts=True))):
                key = length << 40 | value
                found[key] = found.get(key, 0) + n
    return pd.DataFrame({"lang": texts["lang"].iloc[0], "gram": list(found), "n": list(found.values())},
                        columns=["lang", "gram", "n"])


@dataclass
class LanguageModel:
    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; bytes never seen share symbol 0
    context: np.ndarray  # three symbols -> their longest known context
    cost: np.ndarray  # (context * symbols + next symbol, language) -> bits


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from rows of (doc_id, text, lang) with neither text nor lang null.

    About `sample_texts` texts of each language are used, or all if there are
    fewer, chosen by a hash of the doc_id; each is read whole.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(ORDER)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per language, as the model itself has; sent along, the other texts are never shuffled.
    sample = labelled.join(F.broadcast(sizes), "lang").filter(chance * F.col("texts") < sample_texts)
    counted = sample.groupBy("lang").applyInPandas(_counts, "lang string, gram bigint, n bigint").toPandas()
    return _costs(counted)


def _costs(counted: pd.DataFrame) -> LanguageModel:
    """The table of code lengths for the languages' counts (PPM, escape method C)."""
    languages = sorted(counted["lang"].unique())
    grams = {lang: dict(zip(part["gram"].tolist(), part["n"].tolist())) for lang, part in counted.groupby("lang")}
    seen = sorted({key & 255 for found in grams.values() for key in found if key >> 40 == 1})
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1

    # Per language: context -> (next symbols, their counts), contexts as tuples of symbols.
    trees: list[dict[tuple, tuple[list, list]]] = []
    for lang in languages:
        tree: dict[tuple, tuple[list, list]] = {}
        for key, n in grams[lang].items():
            length, value = key >> 40, key & 0xFFFFFFFF
            run = tuple(int(symbol[value >> 8 * k & 255]) for k in range(length - 1, -1, -1))
            after = tree.setdefault(run[:-1], ([], []))
            after[0].append(run[-1])
            after[1].append(n)
        trees.append(tree)
    known = sorted({c for tree in trees for c, (_, n) in tree.items() if sum(n) >= MIN_SEEN} | {()},
                   key=lambda c: (len(c), c))
    number = {c: i for i, c in enumerate(known)}

    cost = np.empty((len(known), size, len(languages)), np.float32)
    for column, tree in enumerate(trees):
        for i, context in enumerate(known):
            shorter = cost[number[_suffix(context, number)], :, column] if context else np.log2(256.0)
            if context not in tree:
                cost[i, :, column] = shorter
                continue
            after, n = tree[context]
            total = sum(n) + len(n)
            cost[i, :, column] = shorter - np.log2(len(n) / total)
            cost[i, after, column] = -np.log2(np.array(n) / total)
    longest = np.zeros((size,) * ORDER, np.int32)
    for context in known:  # short ones first, so longer ones replace them
        longest[(...,) + context if context else ...] = number[context]
    return LanguageModel(languages, symbol, longest.reshape(-1), cost.reshape(len(known) * size, len(languages)))


def _suffix(context: tuple, number: dict[tuple, int]) -> tuple:
    context = context[1:]
    while context not in number:
        context = context[1:]
    return context


def code_lengths(model: LanguageModel, text: str) -> np.ndarray:
    """The exact code length of the whole text in bits, per language."""
    size = round(len(model.context) ** (1 / ORDER))
    symbols = np.concatenate((np.full(ORDER, model.symbol[0]), model.symbol[_bytes(text)]))
    total = np.zeros(len(model.languages))
    for start in range(0, len(symbols) - ORDER, BLOCK):
        part = symbols[start:start + BLOCK + ORDER]
        place = (part[:-3] * size + part[1:-2]) * size + part[2:-1]
        total += model.cost[model.context[place] * size + part[3:]].sum(axis=0, dtype=np.float64)
    return total


def predict(df: DataFrame, model: LanguageModel) -> DataFrame:
    """`df` with `lang_pred` and `score`, from the column `text` alone.

    A text that is null or has no letter, and any text if nothing was learnt, is
    `und` with score 0. The score is the language's share of the probabilities
    that all languages give the text, per byte for texts of over 100 bytes.
    Other columns are kept; input columns with the new names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def guess(text: str | None) -> dict:
        model = shared.value
        if text is None or not model.languages or not any(map(str.isalpha, text)):
            return {"lang_pred": UNKNOWN, "score": 0.0}
        bits = code_lengths(model, text)
        best = int(bits.argmin())
        weight = np.exp2((bits[best] - bits) * min(1.0, 100 / max(1, len(text))))
        return {"lang_pred": model.languages[best], "score": float(1 / weight.sum())}

    @F.arrow_udf("lang_pred string, score double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([guess(text.as_py()) for text in texts], kind)

    return (df.drop("lang_pred", "score").withColumn("_guess", of(F.col("text")))
            .select("*", "_guess.lang_pred", "_guess.score").drop("_guess"))
