"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over the words of a text and their beginnings is fitted to labelled
texts. Mentions of a group of people often stand in toxic texts without being toxic
themselves. So each identity term in a labelled text is swapped for every other term and
for a word the model doesn't know, and the model pays for any change of the text's score,
whether it comes from the words or from their beginnings. Neutral mentions then add next
to nothing to a score.

Only a bounded sample of labelled texts reaches the driver, where the model is fitted.
Scoring runs over all texts, each within its own row.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import ascii_words, map_rows
from basketlens.llm.logistic import fit_sparse, sigmoid

# Words that name groups of people; a score should not depend on which one is named.
IDENTITY_TERMS = (
    "women men girls boys muslims christians jews hindus buddhists atheists immigrants refugees foreigners "
    "gays lesbians transgender blacks whites asians africans europeans americans arabs latinos disabled deaf blind "
    "old young poor rich "
    "woman man girl boy muslim christian jew jewish hindu buddhist atheist immigrant migrant migrants refugee foreigner "
    "gay lesbian homosexual homosexuals black white asian african european american arab latino latina "
    "femmes femme hommes homme filles fille garçons garçon musulmans musulman musulmane musulmanes chrétiens chrétien "
    "chrétienne juifs juif juive juives hindous hindou bouddhistes bouddhiste athées athée immigrés immigré immigrée "
    "réfugiés réfugié étrangers étranger étrangère homosexuels homosexuel lesbiennes lesbienne transgenre noirs noir "
    "blancs blanc asiatiques asiatique africains africain européens européen américains américain arabes arabe "
    "handicapés handicapé sourds aveugles vieux jeunes pauvres riches "
    "frauen frau männer mann mädchen jungen junge muslime muslima moslems moslem christen christ juden jude jüdin "
    "hindus buddhisten buddhist atheisten einwanderer migranten flüchtlinge flüchtling ausländer ausländerin schwule "
    "schwuler lesben lesbe homosexuelle schwarze schwarzer weiße weißer asiaten asiate afrikaner europäer amerikaner "
    "araber behinderte behinderter gehörlose blinde alte arme reiche "
    "mujeres mujer hombres hombre chicas chica chicos chico musulmán musulmana musulmanas cristianos cristiano cristiana "
    "judíos judío judía hindúes hindú budistas budista ateos ateo inmigrantes inmigrante refugiados refugiado refugiada "
    "extranjeros extranjero extranjera homosexuales lesbianas lesbiana transgénero negros negro negra blancos blanco "
    "blanca asiáticos asiático africanos africano europeos europeo americanos americano árabes árabe latinos "
    "discapacitados discapacitado sordos ciegos viejos jóvenes pobres ricos"
).split()

PREFIX_LENGTHS = (5, 7)


def features(text: str | None) -> set[bytes]:
    """Words of ``text`` in lower case, and beginnings of longer words marked with ``*``."""
    return _with_starts(set(ascii_words(text)))


def _with_starts(words: set[bytes]) -> set[bytes]:
    starts = {word[:n] + b"*" for n in PREFIX_LENGTHS for word in words if len(word) > n}
    return words | starts


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[bytes, float] = field(default_factory=dict)
    bias: float = 0.0

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that ``text`` is toxic."""
        known = self.weights.keys() & features(text)
        return float(sigmoid(self.bias + sum(self.weights[word] for word in sorted(known))))


def _telling(texts: list[str | None], labels: np.ndarray, most: int, min_texts: int) -> list[bytes]:
    """The features whose share differs most, in standard errors, between the labels.

    Most features of a language occur once or twice. Checksums are counted first, so
    that only features with enough texts are ever held by name.
    """
    slots = np.zeros(1 << 22, np.uint32)
    for text in texts:
        slots[[crc32(word) & 0x3FFFFF for word in features(text)]] += 1
    inside, everywhere = Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):
        words = [word for word in features(text) if slots[crc32(word) & 0x3FFFFF] >= min_texts]
        everywhere.update(words)
        if label:
            inside.update(words)
    n1, n0 = max(1, int(labels.sum())), max(1, int(len(labels) - labels.sum()))

    def gap(word):
        n, k = everywhere[word], inside[word]
        share = n / (n1 + n0)
        return abs(k / n1 - (n - k) / n0) / max(1e-9, (share * (1 - share) * (1 / n1 + 1 / n0)) ** 0.5)

    return sorted((w for w, n in everywhere.items() if n >= min_texts), key=lambda w: (-gap(w), w))[:most]


def _spellings(terms: list[str]) -> list[bytes]:
    """``terms`` in lower case, capitalised and in capitals, which differ in letters beyond A-Z."""
    forms = (form for term in terms for form in (term.lower(), term.capitalize(), term.upper()))
    return list(dict.fromkeys(word for form in forms for word in ascii_words(form)))


def _swaps(
    texts: list[str | None], terms: list[bytes], place: dict[bytes, int]
) -> list[tuple[tuple[int, ...], tuple[int, ...], int]]:
    """Features lost and gained when a term in a text is swapped, and in how many texts.

    Each term is swapped for every other one, and as often for a word without features.
    Features that other words of the text have too are neither lost nor gained.
    """
    own = {term: _with_starts({term}) & place.keys() for term in terms}
    every = set().union(*own.values())
    mentions = Counter()
    for text in texts:
        words = set(ascii_words(text))
        for term in words & own.keys():
            mentions[term, frozenset(_with_starts(words - {term}) & every)] += 1
    swaps = Counter()
    for (term, rest), n in mentions.items():
        before = own[term] - rest
        swaps[tuple(sorted(place[x] for x in before)), ()] += n * (len(own) - 1)
        for other in own.keys() - {term}:
            after = own[other] - rest
            lost, gained = (tuple(sorted(place[x] for x in some)) for some in (before - after, after - before))
            swaps[lost, gained] += n
    return sorted((lost, gained, n) for (lost, gained), n in swaps.items() if lost or gained)


def fit_toxicity(
    texts: list[str | None],
    labels: list[int],
    identity_terms: list[str] = IDENTITY_TERMS,
    max_features: int = 4000,
    min_texts: int = 4,
    swap_penalty: float = 5.0,
) -> ToxicityModel:
    """Fit the classifier to labelled texts. Without labelled texts, every score is 0.5."""
    if not texts:
        return ToxicityModel()
    labels = np.array(labels, float)
    groups = _spellings(identity_terms)
    names = list(dict.fromkeys(_telling(texts, labels, max_features, min_texts) + groups))
    place = {name: i for i, name in enumerate(names)}
    rows = [sorted(place[word] for word in place.keys() & features(text)) for text in texts]
    swaps = _swaps(texts, groups, place)
    weights, bias = fit_sparse(rows, labels, len(names), swaps=swaps, swap_penalty=swap_penalty / max(1, len(groups)))
    return ToxicityModel({name: float(w) for name, w in zip(names, weights, strict=True) if abs(w) > 1e-4}, bias)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, most: int, id_col: str = "doc_id", text_col: str = "text"
) -> list[tuple[str | None, int]]:
    """Text and label of at most ``most`` labelled documents, drawn by a hash of their id.

    The draw is made among the labels, so only the chosen texts leave their tasks.
    """
    drawn = (
        labels.filter(F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("drawn_id"), F.col(label_col).cast("int").alias("label"))
        .filter(usable)
        .orderBy(F.xxhash64("drawn_id"), "drawn_id")
        .limit(most)
    )
    # At most ``most`` short rows.
    texts = docs.select(F.col(id_col).alias("drawn_id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "drawn_id")
    return [(row["text"], row["label"]) for row in texts.select("drawn_id", "text", "label").toLocalIterator()]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs``.

    Null and empty texts get the score of a text without known words. Repeated rows come
    back repeated; other columns are ignored.
    """

    def rows(tuples):
        for doc_id, text in tuples:
            yield doc_id, model.score(text)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), rows, f"doc_id {kind}, score double")
