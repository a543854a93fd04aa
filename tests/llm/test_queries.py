"""The corpus queries as they run over stored tables, on texts made for each test."""

import os
import re
import tempfile
import time

from basketlens.llm import queries
from basketlens.llm.compression_quality import fit_quality, score_quality

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def stored_documents(spark, texts):
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


def test_license_scan_counts_every_place_in_linear_time(spark):
    texts = [
        None, "", "Under the MIT-License; CC BY, cc-by and the\nApache   License.", "mit licenses, cc bye", "cc by " * 60_000,
        "GNU General Public License é gnu general public license",
    ]
    began = time.time()
    rows = {r.doc_id: r for r in queries.license_scan(spark, stored_documents(spark, texts)).collect()}
    assert time.time() - began < 120
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = []
        for phrase, label in PHRASES.items():
            wanted = phrase.split()
            places += [(n, label) for n in range(len(words)) if words[n] == wanted[0] and words[n : n + len(wanted)] == wanted]
        found, r = sorted(places), rows[i]
        assert (r.n_words, r.n_base) == (len(words), len(found))
        assert (r.first_word, r.last_word) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1


def test_repeated_text_names_its_spans(spark):
    passage = "".join(chr(97 + i * i % 23) + chr(97 + i % 19) for i in range(300))
    rows = {r.doc_id: r for r in queries.repeated_text_removal(spark, stored_documents(spark, ["a" + passage, passage + "é", "other", None])).collect()}
    assert [(s.start, s.end) for s in rows[0].spans] == [(1, 601)] and [(s.start, s.end) for s in rows[1].spans] == [(0, 600)]
    assert [rows[i].n_removed for i in range(4)] == [600, 600, 0, 0] and rows[2].spans == []


def test_quality_traits_behind_the_start_of_long_texts_count(spark):
    # What tells the texts apart comes only after 5000 equal characters.
    start = "plain words without any meaning " * 160
    good = [start + f"careful measured argument number {i} with reasons " * 60 for i in range(30)]
    bad = [start + f"CLICK HERE to win {i} prizes now!!! " * 80 for i in range(30)]
    model = fit_quality(good + bad, [1] * 30 + [0] * 30)
    table = spark.createDataFrame(
        [(1, "careful measured argument with reasons " * 20, 0.5), (2, "CLICK HERE to win prizes now!!! " * 20, 0.5), (3, None, 0.5)],
        "doc_id long, text string, score double",
    )
    scores = {r.doc_id: r.score for r in score_quality(table, model).collect()}
    assert scores[1] > scores[3] > scores[2]
    assert score_quality(table.limit(0), model).collect() == []
