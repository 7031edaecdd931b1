"""Languages of a document as a mixture, from the letters it is written with.

For every language the share of each three-byte sequence is learned from
labelled texts. A document's sequences are then explained by a mixture of
languages whose proportions are fitted by expectation maximisation. A
language joins the mixture only if the likelihood rises by more than a
penalty, so a document has as many languages as its text supports.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashed sequences told apart by a model; with it, the size of a model is fixed for each language.
SEQUENCES = 1 << 15

#: Languages counted side by side in a task before their counts are passed on.
_COUNTED_AT_ONCE = 100

#: Letters in lower case; each other ASCII character is a space.
_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in bytes(range(256)).lower())


def _sequences(text: str | None) -> np.ndarray:
    """Hashed three-byte sequences of a text, runs of spaces counted as one."""
    spelled = np.frombuffer(b" " + b" ".join((text or "").encode().translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    if len(spelled) < 3:
        return spelled[:0]
    codes = spelled[:-2] << np.uint32(16) | spelled[1:-1] << np.uint32(8) | spelled[2:]
    return codes * np.uint32(2654435761) >> np.uint32(17)


class LanguageModel:
    """Shares of the sequences in each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.shares = smooth / smooth.sum(1, keepdims=True)
        self.logs = np.log(self.shares)

    def mixture(self, text: str | None, penalty: float = 4.0) -> dict[str, float]:
        """Proportion of each language in a text, largest first; empty without letters.

        A model that has learned no language calls every text ``und``. A
        further language must raise the log-likelihood by ``penalty`` times the
        logarithm of the number of sequences.
        """
        counts = np.bincount(_sequences(text), minlength=SEQUENCES)
        present = np.flatnonzero(counts)
        if not len(present):
            return {}
        if not self.languages:
            return {"und": 1.0}
        counts = counts[present].astype(float)
        total = counts.sum()
        alone = self.logs[:, present] @ counts
        chosen, weights = [int(alone.argmax())], np.ones(1)
        best, shares = alone.max(), self.shares[:, present]
        while len(chosen) < len(self.languages):
            # The likelihood rises fastest towards the language with the largest slope, and not at all at 1 or less.
            slope = shares @ (counts / (weights @ shares[chosen])) / total
            slope[chosen] = 0
            if slope.max() <= 1:
                break
            wider = [*chosen, int(slope.argmax())]
            tried, likelihood = self._fit(shares[wider], counts, np.append(weights * 0.8, 0.2))
            if likelihood - best <= penalty * np.log(total + 1):
                break
            chosen, weights, best = wider, tried, likelihood
        order = np.argsort(-weights, kind="stable")
        return {self.languages[chosen[i]]: float(weights[i]) for i in order}

    @staticmethod
    def _fit(shares: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
        """Expectation maximisation of the proportions, and the log-likelihood it reaches."""
        for _ in range(50):
            updated = weights * (shares @ (counts / (weights @ shares))) / counts.sum()
            change, weights = np.abs(updated - weights).max(), updated
            if change < 1e-3:
                break
        return weights, float(counts @ np.log(weights @ shares))


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count the sequences of all texts of ``docs`` by ``lang``. Rows without text or ``lang`` teach nothing."""

    def count(batches):
        counts: dict[str, np.ndarray] = {}

        def rows():
            for lang, found in counts.items():
                present = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(present), pa.string()), pa.array(present), pa.array(found[present])], ["lang", "sequence", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if lang not in counts:
                    if len(counts) == _COUNTED_AT_ONCE:
                        yield from rows()
                    counts[lang] = np.zeros(SEQUENCES, np.int64)
                counts[lang] += np.bincount(_sequences(text), minlength=SEQUENCES)
        yield from rows()

    labelled = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    # At most one row per language and hashed sequence comes back.
    found = labelled.mapInArrow(count, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    counts = np.zeros((len(languages), SEQUENCES))
    rows = np.searchsorted(np.array(languages, object), np.array(found["lang"].to_pylist(), object)) if languages else []
    counts[rows, found["sequence"].to_numpy()] = found["n"].to_numpy()
    return LanguageModel(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id`` and ``languages`` (language and proportion, largest first) of every whole text.

    A text that is null or has no letter of any script has no languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def identify(batches):
        for batch in batches:
            found = [[{"lang": k, "share": v} for k, v in shared.value.mixture(text).items()] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "languages"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("string"))
    return docs.select(F.col("doc_id").cast("long"), lettered.alias("text")).mapInArrow(identify, "doc_id long, languages array<struct<lang:string, share:double>>")
