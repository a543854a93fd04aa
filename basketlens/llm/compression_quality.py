"""Quality scores from compression with two dictionaries.

One zstandard dictionary is built from labelled good texts and one from bad texts. A
text that compresses better with the first resembles good text. The difference of the
compressed sizes, divided by their sum, is turned into a probability with a curve
fitted to labelled texts that no dictionary was built from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from basketlens.llm.common import map_rows
from basketlens.llm.logistic import fit_line, sigmoid

# Texts are compressed in stretches of this many bytes. Within a longer stretch the
# text itself would take the dictionary's place, and the difference would fade.
STRETCH = 512


@dataclass(frozen=True)
class QualityModel:
    good: bytes = b""
    bad: bytes = b""
    slope: float = 0.0
    intercept: float = 0.0
    level: int = 3

    def scorer(self) -> QualityScorer:
        return QualityScorer(self)


class QualityScorer:
    """Compressors for both dictionaries; made once for each task."""

    def __init__(self, model: QualityModel):
        self.model = model
        self.compressors = [
            zstandard.ZstdCompressor(
                level=model.level,
                dict_data=zstandard.ZstdCompressionDict(data),
                write_checksum=False,
                write_content_size=False,
                write_dict_id=False,
            )
            if data
            else zstandard.ZstdCompressor(level=model.level)
            for data in (model.good, model.bad)
        ]

    def difference(self, text: str | None) -> float:
        """From -1 to 1; positive if the dictionary of good texts compresses ``text`` better."""
        data = (text or "").encode("utf-8", "replace")
        good, bad = (
            sum(len(c.compress(data[i : i + STRETCH])) for i in range(0, len(data), STRETCH)) for c in self.compressors
        )
        return (bad - good) / (bad + good) if data else 0.0

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that ``text`` is of good quality."""
        return float(sigmoid(self.model.slope * self.difference(text) + self.model.intercept))


def _dictionary(texts: list[bytes], size: int, level: int) -> bytes:
    """A dictionary of about ``size`` bytes, trained on all stretches of every text."""
    stretches = [text[i : i + STRETCH] for text in texts for i in range(0, len(text), STRETCH)]
    try:
        return zstandard.train_dictionary(size, stretches, level=level).as_bytes()
    except zstandard.ZstdError:  # too little text to train on; it then serves as it is
        return b"".join(stretches)[:size]


def fit_quality(texts: list[str | None], labels: list[int], dictionary_bytes: int = 1 << 15, level: int = 3) -> QualityModel:
    """Build both dictionaries from every other labelled text and fit the curve to the rest.

    With no texts of one kind, every score is the share of good texts (0.5 without any).
    """
    known = [(text.encode("utf-8", "replace"), label) for text, label in zip(texts, labels, strict=True) if text]
    split = {label: [text for text, own in known if own == label] for label in (0, 1)}
    if min(len(split[0]), len(split[1])) < 2:
        share = (sum(labels) + 1) / (len(labels) + 2)
        return QualityModel(intercept=float(np.log(share / (1 - share))))
    good, bad = (_dictionary(split[label][::2], dictionary_bytes, level) for label in (1, 0))
    scorer = QualityModel(good, bad, level=level).scorer()
    rest = [(scorer.difference(text.decode("utf-8", "replace")), label) for label in (0, 1) for text in split[label][1::2]]
    values, marks = (np.array(x, float) for x in zip(*rest, strict=True))
    return QualityModel(good, bad, *fit_line(values, marks), level)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs``.

    Null and empty texts get the score of a text that both dictionaries compress alike.
    Repeated rows come back repeated; other columns are ignored.
    """

    def rows(tuples):
        scorer = model.scorer()
        for doc_id, text in tuples:
            yield doc_id, scorer.score(text)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), rows, f"doc_id {kind}, score double")
