"""Each text operator against a plain version of what it computes, on small made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from basketlens.llm.decontaminate import benchmark_leaks, running_hashes, tiles
from basketlens.llm.licenses import NOTICES, NoticeFinder, scan_licenses
from basketlens.llm.line_dedup import dedupe_lines
from basketlens.llm.quality_rules import Rules, host_verdicts, quality_rules
from basketlens.llm.repeated_text import remove_repeated_text
from basketlens.llm.simhash import simhash_groups

SCHEMA = "doc_id bigint, text string, source string, key string, fp bigint, position bigint"


def numbered(n, start=0):
    """Made-up words that all differ."""
    return [f"w{i}x{(i * 7919) % 1009}" for i in range(start, start + n)]


PASSAGE = " ".join(numbered(90, 5000))
ODD = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "\n".join(["same line here"] * 40),
    "ab " * 600,
    "x" * 1500,
    " ".join(numbered(200)),
    " ".join(numbered(200)),
    " ".join(numbered(199) + ["changed"]),
    "intro " + PASSAGE + " " + " ".join(numbered(30, 900)),
    " ".join(numbered(25, 700)) + " " + PASSAGE,
    " ".join(numbered(40_000, 10_000)),
    "é ñ ß " * 100 + "naïve\x00\x1c café fin",
    "a\nb\nc\nd\ne\n" + "\n".join(numbered(10)),
    "z\nb\nc\nd\ny\n" + "\n".join(numbered(10, 50)),
]


def documents(spark, texts=ODD, sources=("a", "b", None)):
    rows = [(i, t, sources[i % len(sources)], "k", 1, 2) for i, t in enumerate(texts)]
    # One row without an id and one that is repeated.
    extra = [(None, "lost and found " * 30, None, None, None, None), rows[8]] if texts else []
    return spark.createDataFrame(rows + extra, SCHEMA).repartition(3)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


OPERATORS = [quality_rules, simhash_groups, remove_repeated_text, dedupe_lines, scan_licenses]


@pytest.mark.parametrize("operator", OPERATORS)
def test_every_row_comes_back_and_empty_tables_give_none(spark, operator):
    docs = documents(spark)
    result = operator(docs).select("doc_id").collect()
    assert Counter(r["doc_id"] for r in result) == Counter(r["doc_id"] for r in docs.select("doc_id").collect())
    assert operator(documents(spark, [])).count() == 0


def test_quality_counts(spark):
    result = by_id(quality_rules(documents(spark)))
    for i, text in enumerate(ODD):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = result[i]
        expected = (
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
            len(covered),
        )
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert row["base_failed"] == failed
        assert not (failed and row["kept"])


def test_a_bad_host_loses_its_good_pages_but_a_small_one_does_not(spark):
    good, bad = " ".join(numbered(60)), "too short"
    rows = [(i, bad if i % 20 else good, "bad.example") for i in range(200)]
    rows += [(1000 + i, good, f"host{i % 10}") for i in range(600)] + [(5000, bad, "new"), (5001, good, "new")]
    result = by_id(quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), rules=Rules()))
    assert not result[0]["kept"] and not result[0]["base_failed"]
    assert result[1000]["kept"] and result[5001]["kept"] and not result[5000]["kept"]


def test_chance_rejects_no_host_among_many_small_ones(spark):
    bad = np.random.default_rng(3).binomial(5, 0.4, 4000)
    rows = [(f"host{i}", k < n) for i, n in enumerate(bad.tolist()) for k in range(5)]
    verdicts = host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"), Rules()).collect()
    assert len(verdicts) == 4000 and all(r["host_kept"] for r in verdicts)
    assert all(abs(r["host_failure_rate"] - 0.4) < 0.05 for r in verdicts)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    base = numbered(400)
    texts = list(ODD)
    for i in range(60):  # a group of close texts, and some that are further away
        changed = list(base)
        for k in range(i % 12):
            changed[(i * 31 + k * 17) % 400] = f"new{i}k{k}"
        texts.append(" ".join(changed))
    result = by_id(simhash_groups(documents(spark, texts)))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    for i, value in prints.items():
        assert (result[i]["fingerprint"], result[i]["component_id"]) == (f"{value:016x}", find(i))
    assert len({find(i) for i in prints}) < len(set(prints.values()))


def test_repeated_strings_are_removed_like_by_hand(spark):
    length = 40
    docs = documents(spark)
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    starts = Counter(data[i : i + length] for _, data in rows for i in range(len(data) - length + 1))
    expected = {}
    for doc_id, data in rows:
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if starts[data[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    for row in remove_repeated_text(docs, length=length).collect():
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == expected[row["doc_id"]]
        assert sum(s["end"] - s["start"] for s in row["spans"]) == row["n_removed"]
    assert 0 < expected[11][1] < expected[11][0]


def test_long_texts_are_searched_in_stretches(spark, monkeypatch):
    monkeypatch.setattr("basketlens.llm.repeated_text.SEGMENT", 64)
    from basketlens.llm.repeated_text import _runs

    data = (" ".join(numbered(60)) + PASSAGE[:200]).encode()
    runs = [run for *_, found, counts, copies in _runs(data, 40) for run in zip(found, counts, copies, strict=True)]
    pieces = [(start, count * copies) for start, count, copies in runs]
    assert [s for s, _ in pieces] == [0, *(s + n for s, n in pieces)][:-1]
    assert pieces[-1][0] + pieces[-1][1] == len(data) - 39


def test_later_runs_of_lines_are_removed(spark):
    docs = documents(spark)
    rows = sorted({(-1 if r["doc_id"] is None else r["doc_id"], r["text"]) for r in docs.collect() if r["text"] is not None})
    seen, expected = set(), {}
    for doc_id, text in rows:
        lines, gone = text.split("\n"), set()
        for i in range(len(lines)):
            for run in (tuple(lines[i : i + n]) for n in (1, 2, 3) if i + n <= len(lines)):
                if len(run) == 3 or len(" ".join(run).split()) >= 50:
                    if run in seen:
                        gone |= set(range(i, i + len(run)))
                    seen.add(run)
        expected[doc_id] = (len(lines), len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone))
    result = by_id(dedupe_lines(docs))
    for doc_id, values in expected.items():
        row = result[None if doc_id < 0 else doc_id]
        assert (row["n_lines"], row["n_removed"], row["text"]) == values
    assert (result[0]["n_lines"], result[0]["text"]) == (0, None)
    assert result[16]["n_removed"] == 3


def test_long_lines_and_copies_of_short_documents_are_removed(spark):
    long, half, rest = " ".join(numbered(60)), " ".join(numbered(30, 100)), " ".join(numbered(25, 200))
    texts = [
        f"first\n{long}\nlast",
        f"other\n{long}\nend",
        f"{half}\n{rest}",
        f"{half}\n{rest}",
        f"{half}\nnew",
        f"{long} more\nshort end",
        f"{long} more\nshort end",
        "few words\nonly",
        "few words\nonly",
    ]
    result = by_id(dedupe_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [result[i]["n_removed"] for i in range(9)] == [0, 1, 0, 2, 0, 0, 2, 0, 0]
    assert result[1]["text"] == "other\nend" and result[3]["text"] == result[6]["text"] == ""


def test_license_phrases_and_changed_notices(spark):
    texts = [
        "Released under the MIT License.",
        "cc-by and CC BY, (gnu) General-Public License",
        "Permision is hereby granted, free of charge, to any persons obtaining a copy",
        "this is free and unencumbered cooking advice released into the kitchen",
        "The mit licenses of old",
        None,
    ]
    result = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [tuple(x) for x in result[0]["phrases"]] == [(3, "mit")]
    assert result[0]["notices"][0]["similarity"] == 1.0 and result[0]["score"] == 1.0
    assert [tuple(x) for x in result[1]["phrases"]] == [(0, "cc-by"), (3, "cc-by"), (5, "gpl")]
    near = result[2]["notices"][0]
    assert (near["label"], near["start"], near["end"]) == ("mit", 0, 12) and 0.9 < near["similarity"] < 1
    assert result[2]["phrases"] == [] and 0.9 < result[2]["score"] < 1
    assert result[3]["score"] == result[4]["score"] == result[5]["score"] == 0 and result[5]["n_words"] == 0


@pytest.mark.parametrize(
    ("text", "label"),
    [
        # Spelling mistakes made up for the test.
        ("this work is licensed under the gnu general publlc license version 3", "gpl"),
        ("this work is licensed under the gnu general public licence version 3", "gpl"),
        ("this text is licensed under cc bv 4 0", "cc-by"),
        ("this text is lisensed under cc by 4 0", "cc-by"),
    ],
)
def test_short_notices_are_found_with_one_edit(text, label):
    found = NoticeFinder(NOTICES, 12).find(f" {text} ".encode())
    assert [x[2] for x in found] == [label] and 0.9 < found[0][3] < 1


def test_benchmark_passages_are_found_in_any_order(spark):
    words = numbered(40, 300)
    item = " ".join(words)
    moved = " ".join(words[20:] + ["between"] + words[:20])
    half = " ".join(words[:15])
    texts = [f"start {item} end", f"before {moved} after", f"only {half} here", " ".join(words[::-1]), None, "yes it is", "it is"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, item_id string")
    items = spark.createDataFrame([(7, item), (8, "Yes, it is."), (9, None), (10, "")], "item_id bigint, text string")
    found = defaultdict(dict)
    for row in benchmark_leaks(docs, items).collect():
        found[row["doc_id"]][row["item_id"]] = row
    assert {k: set(v) for k, v in found.items()} == {0: {7}, 1: {7}, 5: {8}}
    assert found[1][7]["coverage"] == 1.0
    assert [tuple(t) for t in found[1][7]["tiles"]] == [(1, 20, 20), (22, 0, 20)]
    assert benchmark_leaks(docs.limit(0), items).count() == benchmark_leaks(docs, items.limit(0)).count() == 0


def plain_tiling(text, item, least):
    """The longest common sequence of free words, again and again."""
    found, used_text, used_item = [], set(), set()
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while (
                    i + n < len(text)
                    and j + n < len(item)
                    and text[i + n] == item[j + n]
                    and i + n not in used_text
                    and j + n not in used_item
                ):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return found
        found.append((i, j, n))
        used_text |= set(range(i, i + n))
        used_item |= set(range(j, j + n))


def test_tiling_takes_the_longest_free_sequence_each_time(monkeypatch):
    monkeypatch.setattr("basketlens.llm.decontaminate.PAIRS_AT_ONCE", 7)
    random = np.random.default_rng(5)
    several = 0
    for kinds in (1, 2, 3, 3, 4, 4) * 8:
        text, item = (random.integers(1, kinds + 1, n).astype(np.uint64) for n in random.integers(3, 40, 2))
        seeds = running_hashes(item, 3).tolist()
        found = tiles(dict(enumerate(running_hashes(text, 3).tolist())), seeds, 3)
        assert found == plain_tiling(text.tolist(), item.tolist(), 3)
        several += len(found) > 2
    assert several > 5


def test_repetitive_texts_are_tiled_in_little_time():
    text, item = np.ones(50_000, np.uint64), np.ones(200, np.uint64)
    found = tiles(dict(enumerate(running_hashes(text, 5).tolist())), running_hashes(item, 5).tolist(), 5)
    assert found == [(0, 0, 200)]


def test_all_leaks_are_found_among_items_with_common_phrases(spark):
    # Questions that share most of their words, whole, cut, moved and repeated.
    phrase = "which of the following answers is right for the question about".split()
    items = [phrase + numbered(n, 100 * n) for n in range(14)] + [phrase[:3], ["a"] * 30]
    texts = [phrase * 3, ["a"] * 200, numbered(50), phrase[:3]]
    for n, item in enumerate(items):
        texts += [["x"] + item + ["y"], item[: len(item) * 2 // 3], item[n:] + ["z"] + item[:n]]
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            found = plain_tiling(text, item, min(5, len(item)))
            if (coverage := sum(n for *_, n in found) / len(item)) >= 0.6:
                expected[i, j] = (coverage, found)
    docs, benchmark = (
        spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(rows)], f"{name} bigint, text string")
        for rows, name in ((texts, "doc_id"), (items, "item_id"))
    )
    result = benchmark_leaks(docs.union(docs.limit(1)), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): (r["coverage"], [tuple(t) for t in r["tiles"]]) for r in result} == expected
    assert len(result) == len(expected) + sum(i == 0 for i, _ in expected)


def test_repeated_strings_within_and_across_repetitive_texts(spark):
    random, length = np.random.default_rng(3), 40
    parts = ["".join(random.choice(list("ab"), n)) for n in (1, 3, 17, 45, 60, 90)]
    texts = ["".join(parts[i] * k for i, k in random.integers(0, [6, 5], (6, 2)) + [0, 1]) for _ in range(30)]
    texts += [parts[1] * 60, parts[5] + "c" + parts[4], "d" * 41, "e" * 40]
    starts = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in remove_repeated_text(docs, length=length).collect():
        text, gone = texts[row["doc_id"]], set()
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone |= set(range(i, i + length))
        assert {i for span in row["spans"] for i in range(span["start"], span["end"])} == gone
